-- uses: chart_snapshot_summary, publish_gate
SELECT summary.* FROM chart_snapshot_summary summary JOIN publish_gate USING (country, chart_type) WHERE published

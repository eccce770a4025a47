-- uses: publish_gate
-- with: raw_chart_entries = first_copies
SELECT * FROM publish_gate

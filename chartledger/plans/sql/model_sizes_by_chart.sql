-- uses: current_track_momentum, chart_snapshot_summary, publish_gate
WITH model_rows AS (
    SELECT 'stage_chart_entries' AS model, country, chart_type, feed_updated_at FROM stage_chart_entries
    UNION ALL SELECT 'chart_snapshots', country, chart_type, feed_updated_at FROM chart_snapshots
    UNION ALL SELECT 'rank_history', country, chart_type, feed_updated_at FROM rank_history
    UNION ALL SELECT 'track_chart_history', country, chart_type, feed_updated_at FROM track_chart_history
    UNION ALL SELECT 'current_track_momentum', country, chart_type, feed_updated_at FROM current_track_momentum
    UNION ALL SELECT 'chart_snapshot_summary', country, chart_type, feed_updated_at FROM chart_snapshot_summary
)
SELECT model, gate.country, gate.chart_type, count(*) AS row_count, max(feed_updated_at) AS latest_feed_updated_at,
    model IN ('stage_chart_entries', 'chart_snapshots', 'rank_history') AS is_view, published
FROM model_rows
JOIN publish_gate gate
    ON gate.country IS NOT DISTINCT FROM model_rows.country AND gate.chart_type = model_rows.chart_type
GROUP BY ALL

-- uses: current_track_momentum, chart_snapshot_summary
SELECT *
FROM (
    SELECT 'rank_history', 'chart_history_key', country, chart_type, chart_history_key FROM rank_history
    UNION ALL
    SELECT 'track_chart_history', 'chart_history_key', country, chart_type, chart_history_key FROM track_chart_history
    UNION ALL
    SELECT 'current_track_momentum', 'chart_history_key', country, chart_type, chart_history_key
    FROM current_track_momentum
    UNION ALL
    SELECT 'current_track_momentum', 'track_id', country, chart_type, track_id FROM current_track_momentum
    UNION ALL
    SELECT 'chart_snapshot_summary', 'snapshot_key', country, chart_type, snapshot_key FROM chart_snapshot_summary
) checked (model, column_name, country, chart_type, key_value)
WHERE key_value IS NOT NULL

-- uses: on_time_movements, placement_movements
SELECT country, chart_type, feed_updated_at, track_id,
    CASE WHEN a.track_id IS NULL THEN 'added' WHEN b.track_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    a.movement_status AS old_status, b.movement_status AS new_status,
    a.previous_chart_rank AS old_previous_rank, b.previous_chart_rank AS new_previous_rank
FROM on_time_movements a FULL JOIN placement_movements b USING (country, chart_type, feed_updated_at, track_id)
WHERE old_status IS DISTINCT FROM new_status OR old_previous_rank IS DISTINCT FROM new_previous_rank

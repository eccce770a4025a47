-- uses: placement_movements
SELECT country, chart_type, track_id, min(feed_updated_at) AS first_rise_at, max(feed_updated_at) AS last_rise_at,
    count(*) AS rise_count, arg_min(previous_chart_rank, n) AS from_rank, arg_max(chart_rank, n) AS to_rank,
    bool_or(n = last_n) AS is_ongoing
FROM (
    SELECT *,
        count(*) FILTER (movement_status != 'moved_up') OVER (PARTITION BY country, chart_type, track_id ORDER BY n)
            AS breaks
    FROM placement_movements JOIN placed_snapshots USING (country, chart_type, feed_updated_at)
)
WHERE movement_status = 'moved_up'
GROUP BY 1, 2, 3, breaks
HAVING rise_count >= 3

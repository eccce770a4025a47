-- uses: placement_movements
SELECT country, chart_type, track_id, run_number,
    min(feed_updated_at) AS started_at,
    max(feed_updated_at) FILTER (chart_rank IS NOT NULL) AS last_seen_at,
    max(feed_updated_at) FILTER (chart_rank IS NULL) AS dropped_at,
    count(chart_rank) AS snapshot_count,
    arg_min(chart_rank, feed_updated_at) AS entry_rank,
    min(chart_rank) AS best_rank,
    arg_max(chart_rank, feed_updated_at) AS last_rank
FROM (
    SELECT *,
        count(*) FILTER (previous_chart_rank IS NULL)
            OVER (PARTITION BY country, chart_type, track_id ORDER BY feed_updated_at) AS run_number
    FROM placement_movements
)
GROUP BY ALL

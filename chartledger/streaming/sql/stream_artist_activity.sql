-- uses: stage_chart_entries
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, artist_id, count(*) AS entry_count,
    count(*) FILTER (chart_rank <= 10) AS top_10_count, min(chart_rank) AS best_rank
FROM (
    SELECT *, (feed_updated_at::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start
    FROM stage_chart_entries
    WHERE feed_updated_at IS NOT NULL AND artist_id IS NOT NULL
)
GROUP BY ALL

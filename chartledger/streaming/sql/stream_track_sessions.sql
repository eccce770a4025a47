-- uses: chart_placements
WITH gaps AS (
    SELECT *,
        feed_updated_at > INTERVAL 36 HOUR
            + lag(feed_updated_at) OVER (PARTITION BY country, chart_type, track_id ORDER BY feed_updated_at) AS opens
    FROM chart_placements
)
SELECT country, chart_type, track_id, min(feed_updated_at) AS started_at, max(feed_updated_at) AS last_seen_at,
    count(*) AS placement_count, min(chart_rank) AS best_rank
FROM (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY country, chart_type, track_id ORDER BY feed_updated_at) AS spell
    FROM gaps
)
GROUP BY 1, 2, 3, spell

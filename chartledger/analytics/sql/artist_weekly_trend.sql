-- uses: numbered_placements
WITH weeks AS (
    SELECT chart_type, artist_id, week, count(*) AS placement_count, count(DISTINCT track_id) AS track_count,
        count(DISTINCT country) AS storefront_count, min(chart_rank) AS best_rank,
        sum(if(chart_rank <= 50, 51 - chart_rank, 0))::BIGINT AS points
    FROM numbered_placements
    WHERE artist_id IS NOT NULL
    GROUP BY ALL
)
SELECT weeks.*, points - coalesce(points_before, 0) AS points_change
FROM weeks
LEFT JOIN (SELECT chart_type, artist_id, week + 7 AS week, points AS points_before FROM weeks)
    USING (chart_type, artist_id, week)

-- uses: placement_movements
SELECT country, chart_type, bands[1] AS from_band, bands[2] AS to_band, count(*) AS transition_count,
    transition_count / sum(transition_count) OVER (PARTITION BY country, chart_type, from_band) AS share
FROM (
    SELECT *, [
        CASE WHEN r IS NULL THEN 'out' WHEN r > 25 THEN 'rest' WHEN r > 10 THEN 'top_25' ELSE 'top_10' END
        FOR r IN [previous_chart_rank, chart_rank]
    ] AS bands
    FROM placement_movements JOIN placed_snapshots USING (country, chart_type, feed_updated_at)
    WHERE n > 1
)
GROUP BY 1, 2, 3, 4

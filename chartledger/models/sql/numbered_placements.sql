-- uses: chart_placements
-- Placements with n, the number of their snapshot in its chart, and last_n, that of the latest one.
SELECT *,
    max(n) OVER (PARTITION BY country, chart_type) AS last_n,
    date_trunc('week', snapshot_date)::DATE AS week
FROM (
    SELECT *,
        dense_rank() OVER (PARTITION BY country, chart_type ORDER BY feed_updated_at) AS n,
        timezone('America/Chicago', timezone('UTC', feed_updated_at))::DATE AS snapshot_date
    FROM chart_placements
)

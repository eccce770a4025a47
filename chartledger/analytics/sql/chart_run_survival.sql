-- uses: chart_runs
WITH runs AS (
    SELECT chart_type, primary_genre, snapshot_count, dropped_at IS NOT NULL AS ended
    FROM chart_runs JOIN numbered_placements USING (country, chart_type, track_id)
    WHERE feed_updated_at = started_at AND n > 1
),
steps AS (
    SELECT chart_type, primary_genre, snapshot_count AS run_length, count(*) AS ended_count
    FROM runs
    WHERE ended
    GROUP BY ALL
)
SELECT *,
    product(1 - ended_count / at_risk_count) OVER (PARTITION BY chart_type, primary_genre ORDER BY run_length)
        AS survival
FROM (
    SELECT *, ended_count + (
        SELECT count(*) FROM runs r
        WHERE r.chart_type = s.chart_type AND r.primary_genre IS NOT DISTINCT FROM s.primary_genre
            AND r.snapshot_count > s.run_length
    ) AS at_risk_count
    FROM steps s
)

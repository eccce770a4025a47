-- uses: placement_outcomes
WITH RECURSIVE observations AS (SELECT * FROM placement_outcomes WHERE next_date IS NOT NULL),
life AS (
    SELECT country, chart_type, chart_rank, count(*) AS observation_count, 0::DOUBLE AS expected_snapshots, 0 AS step
    FROM observations
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT o.country, o.chart_type, o.chart_rank, count(*),
        avg(if(next_rank IS NULL, 0, 1 + coalesce(later.expected_snapshots, 0))), own.step + 1
    FROM observations o
    JOIN life own USING (country, chart_type, chart_rank)
    LEFT JOIN life later
        ON later.country = o.country AND later.chart_type = o.chart_type AND later.chart_rank = next_rank
    WHERE own.step < 14
    GROUP BY 1, 2, 3, own.step
)
SELECT * EXCLUDE (step) FROM life WHERE step = 14

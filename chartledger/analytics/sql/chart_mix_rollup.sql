-- uses: numbered_placements
SELECT
    CASE grouping(chart_type, country, month) WHEN 0 THEN 'month' WHEN 1 THEN 'chart' WHEN 3 THEN 'chart_type'
        ELSE 'total' END AS level,
    chart_type, country, month, count(*) AS placement_count,
    count(*) FILTER (age BETWEEN 0 AND 30) AS new_count,
    count(*) FILTER (age BETWEEN 31 AND 364) AS middle_count,
    count(*) FILTER (age >= 365) AS catalog_count,
    count(*) FILTER (coalesce(age, -1) < 0) AS unknown_age_count,
    count(*) FILTER (content_advisory_rating = 'Explicit') AS explicit_count,
    count(DISTINCT track_id) AS track_count
FROM (
    SELECT *, date_trunc('month', snapshot_date)::DATE AS month, snapshot_date - release_date AS age
    FROM numbered_placements
)
GROUP BY ROLLUP (chart_type, country, month)
HAVING count(*) > 0

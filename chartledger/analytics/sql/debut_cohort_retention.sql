-- uses: debuts
WITH eligible AS (
    SELECT country, chart_type, track_id, week AS debut_week, snapshots_later, n + snapshots_later AS n
    FROM (SELECT *, unnest([1, 3, 7, 14, 28]::BIGINT[]) AS snapshots_later FROM debuts) d
    WHERE d.n + snapshots_later <= last_n
)
SELECT chart_type, debut_week, snapshots_later, count(*) AS eligible_count, count(chart_rank) AS retained_count,
    retained_count / eligible_count AS retention
FROM eligible LEFT JOIN numbered_placements USING (country, chart_type, track_id, n)
GROUP BY 1, 2, 3

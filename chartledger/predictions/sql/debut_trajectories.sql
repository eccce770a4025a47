-- uses: debuts
WITH steps AS (
    SELECT country, chart_type, track_id, unnest(range(d.n, d.n + 7)) AS n FROM debuts d WHERE d.n + 6 <= last_n
),
depths AS (SELECT country, chart_type, n, max(chart_rank) AS depth FROM numbered_placements GROUP BY ALL)
SELECT country, chart_type, track_id, list(coalesce(chart_rank / depth, 1) ORDER BY n) AS trajectory
FROM steps
JOIN depths USING (country, chart_type, n)
LEFT JOIN numbered_placements USING (country, chart_type, track_id, n)
GROUP BY ALL

-- uses: chart_placements
WITH charts AS (SELECT country, chart_type, list(DISTINCT track_id) AS tracks FROM chart_placements GROUP BY ALL)
SELECT chart_type, a.country AS country_a, b.country AS country_b,
    len(list_intersect(a.tracks, b.tracks)) / list_unique(a.tracks || b.tracks) AS similarity
FROM charts a JOIN charts b USING (chart_type)
WHERE a.country < b.country

-- uses: numbered_placements
WITH charts AS (
    SELECT country, chart_type, list(track_id) AS tracks FROM numbered_placements WHERE n = last_n GROUP BY ALL
)
SELECT chart_type, a.country AS country_a, b.country AS country_b,
    len(list_intersect(a.tracks, b.tracks)) AS shared_count,
    shared_count / list_unique(a.tracks || b.tracks) AS similarity
FROM charts a JOIN charts b USING (chart_type)
WHERE a.country < b.country AND similarity >= 0.5

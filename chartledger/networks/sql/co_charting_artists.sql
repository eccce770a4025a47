-- uses: chart_placements
WITH on_top AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS total
    FROM (SELECT DISTINCT country, chart_type, feed_updated_at, artist_id FROM chart_placements WHERE chart_rank <= 10)
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS snapshot_count,
    count(DISTINCT (country, chart_type)) AS chart_count,
    snapshot_count / (min(a.total) + min(b.total) - snapshot_count) AS affinity
FROM on_top a JOIN on_top b USING (country, chart_type, feed_updated_at)
WHERE a.artist_id < b.artist_id
GROUP BY 1, 2

-- uses: chart_placements
SELECT country, chart_type, feed_updated_at,
    row_number() OVER (PARTITION BY country, chart_type, feed_updated_at ORDER BY chart_rank, track_id) AS position,
    chart_rank, track_id, track_name, artist_name, primary_genre
FROM chart_placements
QUALIFY position <= 5

-- uses: numbered_placements
SELECT country, chart_type, track_id, feed_updated_at, chart_rank, track_name, artist_name
FROM numbered_placements
WHERE n = last_n

-- uses: stage_chart_entries
SELECT country, chart_type, feed_updated_at, track_id,
    min(chart_rank) AS chart_rank,
    min(track_name) AS track_name,
    min(artist_id) AS artist_id,
    min(artist_name) AS artist_name,
    min(primary_genre) AS primary_genre,
    min(release_date) AS release_date,
    min(content_advisory_rating) AS content_advisory_rating,
    min(ingested_at) AS ingested_at,
    count(*) AS row_count
FROM stage_chart_entries
WHERE country IS NOT NULL AND feed_updated_at IS NOT NULL AND track_id IS NOT NULL AND chart_rank >= 1
GROUP BY 1, 2, 3, 4

-- uses: chart_placements
SELECT track_id, track_name, artist_id, artist_name, primary_genre, release_date,
    min(feed_updated_at) OVER (PARTITION BY track_id) AS first_seen_at,
    feed_updated_at AS last_seen_at,
    min(chart_rank) OVER (PARTITION BY track_id) AS best_rank
FROM chart_placements
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY feed_updated_at DESC, country, chart_type) = 1

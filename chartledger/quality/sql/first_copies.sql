-- uses: typed_raw_entries
SELECT * EXCLUDE (feed_time, ingestion_time, staged_country, staged_chart_type, ingestion_date)
FROM typed_raw_entries
QUALIFY staged_country IS NULL OR feed_time IS NULL OR track_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY staged_country, staged_chart_type, feed_time, track_id
    ORDER BY ingestion_time, rank, ingested_at, feed_updated, country, chart_title, chart_type, track_name, artist_name
)

-- uses: typed_raw_entries
SELECT source_file, rank, country, chart_type, track_id, feed_updated, ingested_at,
    concat_ws(',',
        if(track_id IS NULL, 'no_track_id', NULL),
        if(track_name IS NULL, 'no_track_name', NULL),
        if(artist_name IS NULL, 'no_artist_name', NULL),
        if(country IS NULL, 'no_country', NULL),
        if(feed_updated IS NULL, 'no_feed_updated', NULL),
        if(feed_updated IS NOT NULL AND feed_time IS NULL, 'bad_feed_updated', NULL),
        if(ingestion_time IS NULL, 'bad_ingested_at', NULL)
    ) AS reasons
FROM typed_raw_entries
WHERE reasons != ''

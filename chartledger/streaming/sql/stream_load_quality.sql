-- uses: typed_raw_entries
SELECT ingestion_date, staged_chart_type AS chart_type, count(*) AS row_count,
    count(*) FILTER (misses_value) AS missing_value_count,
    count(*) FILTER (feed_time IS NULL) AS bad_feed_time_count,
    count(*) FILTER (misses_value OR feed_time IS NULL OR ingestion_time IS NULL) AS faulty_count
FROM (SELECT *, (track_id || track_name || artist_name || country) IS NULL AS misses_value FROM typed_raw_entries)
GROUP BY ingestion_date, staged_chart_type

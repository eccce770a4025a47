-- uses: typed_raw_entries
SELECT * EXCLUDE (feed_time, ingestion_time, staged_country, staged_chart_type, ingestion_date)
FROM typed_raw_entries
WHERE ingestion_time IS NULL OR ingestion_time < TIMESTAMP '2026-03-13'

-- uses: normalize_feeds, typed_raw_entries
WITH offers AS (
    SELECT DISTINCT source_file, modified_at, country, chart_type,
        timezone('America/Chicago', timezone('UTC', modified_at))::DATE AS ingestion_date
    FROM normalize_feeds JOIN feed_files ON file_name = source_file
    WHERE country IS NOT NULL
)
SELECT * FROM normalize_feeds
WHERE source_file IN (
    SELECT first(source_file ORDER BY modified_at, source_file)
    FROM offers ANTI JOIN typed_raw_entries USING (country, chart_type, ingestion_date)
    GROUP BY country, chart_type, ingestion_date
)

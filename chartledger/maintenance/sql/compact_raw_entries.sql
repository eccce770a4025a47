-- uses: typed_raw_entries
SELECT ingestion_date, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
    count(DISTINCT country) AS storefront_count
FROM typed_raw_entries
GROUP BY 1

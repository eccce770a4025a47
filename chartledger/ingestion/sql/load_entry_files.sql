-- uses: entry_lines, typed_raw_entries
WITH contents AS (
    SELECT file_name, count(*) AS line_count,
        bool_and(json_type(entry) IS NOT DISTINCT FROM 'OBJECT') AS is_whole,
        first(entry ORDER BY line_number) AS head
    FROM entry_lines
    GROUP BY 1
),
heads AS (
    SELECT file_name, line_count AS rows_in_file,
        head ->> 'country' AS country, head ->> 'chart_type' AS chart_type, head ->> 'feed_updated' AS feed_updated,
        head ->> 'ingested_at' AS stamp,
        timezone('America/Chicago', TRY_CAST(stamp AS TIMESTAMPTZ))::DATE AS snapshot_date
    FROM contents
    WHERE is_whole
),
valid AS (
    SELECT * FROM heads
    WHERE country IS NOT NULL AND chart_type IS NOT NULL AND snapshot_date IS NOT NULL
        AND stamp SIMILAR TO '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
)
SELECT file_name,
    CASE
        WHEN rows_in_file IS NULL THEN 'rejected'
        WHEN is_stored THEN 'skipped'
        WHEN row_number() OVER (PARTITION BY country, chart_type, snapshot_date ORDER BY modified_at, file_name) > 1
            THEN 'skipped'
        ELSE 'loaded'
    END AS status,
    country, chart_type, feed_updated, snapshot_date, rows_in_file,
    if(status = 'loaded', rows_in_file, 0) AS rows_added
FROM entry_files
LEFT JOIN valid USING (file_name)
LEFT JOIN (
    SELECT DISTINCT country, chart_type, ingestion_date AS snapshot_date, true AS is_stored FROM typed_raw_entries
) USING (country, chart_type, snapshot_date)
WHERE starts_with(file_name, 'chart_entries_') AND ends_with(file_name, '.jsonl')

WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_chart_entries)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(cells.column_name) AS row_count,
    row_count - count(cell) AS null_count,
    count(*) FILTER (cell SIMILAR TO '[\t-\r\x85\pZ]*') AS blank_count,
    count(*) FILTER (regexp_matches(cell, '^[\t-\r\x85\pZ]|[\t-\r\x85\pZ]$')) AS padded_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell)) AS max_length
FROM (DESCRIBE raw_chart_entries) LEFT JOIN cells USING (column_name)
GROUP BY 1

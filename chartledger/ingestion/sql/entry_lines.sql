WITH lists AS (
    SELECT file_name, string_split(content, chr(10)) AS lines
    FROM entry_files
    WHERE starts_with(file_name, 'chart_entries_') AND ends_with(file_name, '.jsonl')
)
SELECT file_name, line_number, TRY_CAST(line AS JSON) AS entry
FROM (SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM lists)
WHERE line NOT SIMILAR TO '[\t-\r\x85\pZ]*'

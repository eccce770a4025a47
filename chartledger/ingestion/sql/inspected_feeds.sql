WITH parsed AS (
    SELECT *, TRY_CAST(payload AS JSON) AS document
    FROM feed_files
    WHERE starts_with(file_name, 'top_songs_') AND ends_with(file_name, '.json')
)
SELECT *,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_array_length(document, '$.feed.results') > 0 THEN 'ok'
        ELSE 'empty'
    END AS status,
    if(status = 'ok', json_extract(document, '$.feed'), NULL) AS feed
FROM parsed

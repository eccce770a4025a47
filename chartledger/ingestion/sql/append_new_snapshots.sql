-- uses: entry_lines, load_entry_files
SELECT * FROM raw_chart_entries
UNION ALL
SELECT entry ->> 'ingested_at', entry ->> 'feed_updated', entry ->> 'country', entry ->> 'chart_title',
    entry ->> 'chart_type',
    if(json_type(entry, '$.rank') IN ('BIGINT', 'UBIGINT'), TRY_CAST(entry ->> 'rank' AS BIGINT), NULL),
    entry ->> 'track_id', entry ->> 'track_name', entry ->> 'artist_name', entry ->> 'artist_id',
    entry ->> 'release_date', entry ->> 'kind', entry ->> 'primary_genre', entry ->> 'artist_url',
    entry ->> 'track_url', entry ->> 'artwork_url', entry ->> 'content_advisory_rating', entry ->> 'source_file'
FROM entry_lines JOIN load_entry_files USING (file_name)
WHERE status = 'loaded'

-- uses: normalize_newest_feeds
SELECT 'chart_entries_' || regexp_extract(source_file, '^top_songs_(.*)_[^_]*$', 1)
        || strftime(modified_at, '_%Y%m%dT%H%M%SZ.jsonl') AS file_name,
    modified_at, string_agg(to_json(entries)::VARCHAR, chr(10) ORDER BY rank) AS content, source_file
FROM normalize_newest_feeds entries JOIN feed_files feeds ON feeds.file_name = source_file
GROUP BY source_file, modified_at

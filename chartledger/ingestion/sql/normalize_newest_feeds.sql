-- uses: normalize_feeds
SELECT * FROM normalize_feeds
WHERE source_file IN (
    SELECT last(file_name ORDER BY modified_at, file_name)
    FROM feed_files
    WHERE file_name SIMILAR TO 'top_songs_.*_[^_]*\.json'
    GROUP BY regexp_replace(file_name, '_[^_]*$', '')
)

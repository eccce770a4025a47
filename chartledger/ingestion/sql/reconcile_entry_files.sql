-- uses: entry_lines, timed_entry_files, typed_loaded_entries
WITH ranks AS (
    SELECT file_name, entry ->> 'track_id' AS track_id, NULL AS stored,
        if(json_type(entry, '$.rank') IN ('BIGINT', 'UBIGINT'), TRY_CAST(entry ->> 'rank' AS BIGINT), NULL) AS offered
    FROM entry_lines
    UNION ALL
    SELECT file_name, track_id, rank, NULL
    FROM timed_entry_files JOIN typed_loaded_entries USING (country, chart_type)
    WHERE ingestion_date = snapshot_date
),
tracks AS (
    SELECT file_name, min(offered) AS offered, min(stored) AS stored
    FROM ranks
    WHERE track_id IS NOT NULL
    GROUP BY file_name, track_id
)
SELECT file_name, status, country, chart_type, snapshot_date,
    count(*) FILTER (offered = stored) AS same_count,
    count(*) FILTER (offered != stored) AS moved_count,
    count(offered) FILTER (stored IS NULL) AS file_only_count,
    count(stored) FILTER (offered IS NULL) AS table_only_count,
    feed_time IS NOT NULL AND is_stored IS NULL AS snapshot_lost
FROM timed_entry_files
LEFT JOIN tracks USING (file_name)
LEFT JOIN (
    SELECT DISTINCT country, chart_type, feed_time, true AS is_stored FROM typed_loaded_entries
) USING (country, chart_type, feed_time)
GROUP BY ALL

-- uses: typed_raw_entries
WITH arrived AS (
    SELECT *, coalesce(ingestion_time, '-infinity') AS arrival FROM typed_raw_entries
),
judged AS (
    SELECT *,
        CASE
            WHEN track_id IS NULL OR track_name IS NULL OR artist_name IS NULL OR staged_country IS NULL
                OR ingestion_time IS NULL OR (feed_updated IS NOT NULL AND feed_time IS NULL) THEN 1
            WHEN feed_updated IS NULL THEN 2
            WHEN count(*) OVER (
                PARTITION BY staged_country, staged_chart_type, feed_time, track_id ORDER BY arrival
            ) > 1 THEN 3
        END AS step
    FROM arrived
),
broken AS (
    SELECT *, min(arrival) FILTER (step IS NOT NULL) OVER (PARTITION BY staged_country, staged_chart_type) AS broke_at
    FROM judged
)
SELECT staged_country AS country, staged_chart_type AS chart_type, nullif(broke_at, '-infinity') AS failed_at,
    min(source_file) FILTER (arrival = broke_at) AS source_file,
    ['stage_chart_entries', 'chart_snapshots', 'rank_history'][min(step) FILTER (arrival = broke_at)]
        AS first_failed_model,
    max(feed_time) FILTER (arrival < broke_at) AS last_good_feed_at,
    count(DISTINCT feed_time) - count(DISTINCT feed_time) FILTER (arrival < broke_at) AS withheld_snapshot_count
FROM broken
WHERE broke_at IS NOT NULL
GROUP BY staged_country, staged_chart_type, broke_at

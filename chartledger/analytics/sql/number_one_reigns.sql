-- uses: placed_snapshots
WITH led AS (
    SELECT *, n - row_number() OVER (PARTITION BY country, chart_type, top_track_id ORDER BY n) AS reign
    FROM placed_snapshots
    WHERE top_rank = 1
),
reigns AS (
    SELECT country, chart_type, top_track_id AS track_id, reign,
        min(feed_updated_at) AS started_at, max(feed_updated_at) AS last_led_at, count(*) AS snapshot_count,
        bool_or(n = last_n) AS is_current, max(n) + 1 AS n
    FROM led
    GROUP BY 1, 2, 3, 4
)
SELECT country, chart_type, started_at, last_led_at, track_id, snapshot_count,
    top_track_id AS successor_track_id, is_current
FROM reigns LEFT JOIN led USING (country, chart_type, n)

-- uses: stage_chart_entries
SELECT country, chart_type, feed_updated_at, count(DISTINCT ingested_at) AS load_count,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
    count(*) AS row_count, count(DISTINCT track_id) AS track_count
FROM stage_chart_entries
WHERE country IS NOT NULL AND feed_updated_at IS NOT NULL
GROUP BY ALL
HAVING load_count > 1

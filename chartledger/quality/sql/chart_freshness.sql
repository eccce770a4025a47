-- uses: stage_chart_entries
WITH charts AS (
    SELECT country, chart_type, max(feed_updated_at) AS latest_feed_updated_at, max(ingested_at) AS latest_ingested_at,
        timezone('America/Chicago', timezone('UTC', latest_feed_updated_at))::DATE AS updated_on,
        timezone('America/Chicago', timezone('UTC', latest_ingested_at))::DATE AS loaded_on
    FROM stage_chart_entries
    WHERE country IS NOT NULL AND feed_updated_at IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT * EXCLUDE (updated_on, loaded_on),
    max(loaded_on) OVER () - updated_on AS days_since_update,
    max(loaded_on) OVER () - loaded_on AS days_since_load,
    days_since_update > 2 AS is_stale
FROM charts

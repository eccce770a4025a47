-- uses: stage_chart_entries
WITH collected AS (
    SELECT DISTINCT country, chart_type, timezone('America/Chicago', timezone('UTC', ingested_at))::DATE AS on_date
    FROM stage_chart_entries
    WHERE country IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT country, chart_type, on_date + 1 AS gap_start,
    lead(on_date) OVER (PARTITION BY country, chart_type ORDER BY on_date) - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_days
FROM collected
QUALIFY missing_days > 0

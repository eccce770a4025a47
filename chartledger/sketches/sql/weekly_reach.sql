-- uses: stage_chart_entries
SELECT chart_type, week, count(*) AS row_count,
    count(DISTINCT track_id) AS track_count, count(DISTINCT artist_id) AS artist_count
FROM (
    SELECT *, date_trunc('week', timezone('America/Chicago', timezone('UTC', feed_updated_at)))::DATE AS week
    FROM stage_chart_entries
    WHERE feed_updated_at IS NOT NULL
)
GROUP BY chart_type, ROLLUP (week)

-- uses: stage_chart_entries
SELECT chart_type, artist_id, count(*) AS row_count, sum(count(*)) OVER (PARTITION BY chart_type)::BIGINT AS total_count
FROM stage_chart_entries
WHERE artist_id IS NOT NULL
GROUP BY 1, 2

-- uses: stage_chart_entries
SELECT country, chart_type, feed_updated_at, max(chart_rank) AS depth,
    median(depth::DOUBLE) OVER (
        PARTITION BY country, chart_type ORDER BY feed_updated_at ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS usual_depth
FROM stage_chart_entries
WHERE country IS NOT NULL AND feed_updated_at IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY depth < 0.8 * usual_depth

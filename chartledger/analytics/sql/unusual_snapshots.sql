-- uses: chart_turnover
SELECT country, chart_type, feed_updated_at, entered_count + left_count AS churn,
    median(churn::DOUBLE) OVER (PARTITION BY country, chart_type) AS median_churn,
    mad(churn::DOUBLE) OVER (PARTITION BY country, chart_type) AS spread
FROM chart_turnover
QUALIFY churn > median_churn + 4 * greatest(spread, 1)

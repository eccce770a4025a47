-- uses: placement_movements
SELECT country, chart_type, feed_updated_at, count(rank_change) AS kept_count,
    count(*) FILTER (previous_chart_rank IS NULL) AS entered_count,
    count(*) FILTER (chart_rank IS NULL) AS left_count,
    kept_count / count(*) AS overlap,
    round(nullif(corr(chart_rank, previous_chart_rank), 'NaN'::DOUBLE), 9) AS rank_correlation
FROM placement_movements
WHERE movement_status != 'baseline'
GROUP BY 1, 2, 3

-- uses: chart_placements
SELECT country, chart_type, p.feed_updated_at, track_id, p.chart_rank,
    count(*) AS week_appearances, avg(e.chart_rank) AS week_average_rank, min(e.chart_rank) AS week_best_rank,
    arg_min(e.chart_rank - p.chart_rank, e.feed_updated_at) AS week_gain
FROM chart_placements p JOIN chart_placements e USING (country, chart_type, track_id)
WHERE e.feed_updated_at <= p.feed_updated_at AND e.feed_updated_at > p.feed_updated_at - INTERVAL 168 HOUR
GROUP BY ALL

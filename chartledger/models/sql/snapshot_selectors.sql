-- uses: track_chart_history
SELECT snapshot_selector, max(snapshot_date) AS newest_date, count(DISTINCT (country, chart_type)) AS chart_count,
    count(DISTINCT (country, chart_type, feed_updated_at)) AS snapshot_count, count(*) AS event_count
FROM track_chart_history
GROUP BY 1

-- uses: track_chart_history
SELECT chart_type, snapshot_date,
    count(DISTINCT country) AS storefront_count,
    count(DISTINCT (country, feed_updated_at)) AS snapshot_count,
    count(*) FILTER (is_charting_in_snapshot) AS charting_track_count,
    count(*) FILTER (movement_status = 'baseline') AS baseline_count,
    count(*) FILTER (movement_status = 'first_observed') AS first_observed_count,
    count(*) FILTER (movement_status = 're_entry') AS re_entry_count,
    count(*) FILTER (movement_status = 'moved_up') AS moved_up_count,
    count(*) FILTER (movement_status = 'moved_down') AS moved_down_count,
    count(*) FILTER (movement_status = 'unchanged') AS unchanged_count,
    count(*) FILTER (movement_status = 'dropped') AS dropped_count,
    avg(abs(rank_change)) AS average_absolute_rank_change
FROM track_chart_history
GROUP BY ALL

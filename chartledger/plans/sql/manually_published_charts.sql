-- uses: current_track_momentum, publish_gate
-- with: raw_chart_entries = manually_grown_entries
SELECT country AS staged_country, chart_type, published,
    count(track_id) FILTER (published) AS current_row_count,
    max(feed_updated_at) FILTER (published) AS current_feed_updated_at
FROM publish_gate LEFT JOIN current_track_momentum USING (country, chart_type)
GROUP BY ALL

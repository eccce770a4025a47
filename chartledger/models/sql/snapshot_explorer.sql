-- uses: track_chart_history
SELECT country, chart_type, feed_updated_at, snapshot_number, track_id, track_name, artist_name, primary_genre,
    chart_rank, previous_chart_rank, rank_change, movement_label, best_rank_to_date
FROM track_chart_history
WHERE snapshot_selector = 'Mar 8, 2026'

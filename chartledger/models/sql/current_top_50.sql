-- uses: current_track_momentum
SELECT country, chart_type, snapshot_date, current_rank, track_id, track_name, artist_name, movement_label,
    previous_chart_rank, rank_change, best_rank_to_date, chart_appearances_to_date
FROM current_track_momentum
WHERE current_rank <= 50

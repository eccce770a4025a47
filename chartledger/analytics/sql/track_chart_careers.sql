-- uses: placement_movements
SELECT country, chart_type, track_id,
    min(feed_updated_at) AS first_observed_at, max(feed_updated_at) AS last_observed_at,
    arg_min(chart_rank, n) AS first_rank, min(chart_rank) AS best_rank,
    first(feed_updated_at ORDER BY chart_rank, n) AS peaked_at,
    count(*) AS appearances, count(*) FILTER (chart_rank <= 10) AS top_10_appearances,
    median(chart_rank) AS median_rank,
    count(*) FILTER (movement_status = 're_entry') AS re_entry_count,
    bool_or(n = last_n) AS is_currently_charting
FROM numbered_placements JOIN placement_movements USING (country, chart_type, feed_updated_at, track_id, chart_rank)
GROUP BY ALL

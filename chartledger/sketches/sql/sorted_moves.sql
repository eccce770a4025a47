-- uses: placement_movements
SELECT chart_type, week, list_sort(list(abs(rank_change))) AS moves
FROM placement_movements JOIN numbered_placements USING (country, chart_type, feed_updated_at, track_id)
WHERE rank_change IS NOT NULL
GROUP BY ALL

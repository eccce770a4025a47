-- uses: placement_movements
SELECT country, chart_type, feed_updated_at, if(rank_change > 0, 'up', 'down') AS direction,
    row_number() OVER (
        PARTITION BY country, chart_type, feed_updated_at, direction
        ORDER BY abs(rank_change) DESC, chart_rank, track_id
    ) AS position,
    track_id, chart_rank, previous_chart_rank, rank_change
FROM placement_movements
WHERE rank_change != 0
QUALIFY position <= 5

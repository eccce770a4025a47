-- uses: placed_snapshots
-- Every placement with the date of its chart's next snapshot, and its rank one and three snapshots later.
SELECT country, chart_type, feed_updated_at, track_id, chart_rank, snapshot_date, next_date, next_rank, third_rank
FROM numbered_placements
LEFT JOIN (SELECT country, chart_type, n - 1 AS n, snapshot_date AS next_date FROM placed_snapshots)
    USING (country, chart_type, n)
LEFT JOIN (SELECT country, chart_type, track_id, n - 1 AS n, chart_rank AS next_rank FROM numbered_placements)
    USING (country, chart_type, track_id, n)
LEFT JOIN (SELECT country, chart_type, track_id, n - 3 AS n, chart_rank AS third_rank FROM numbered_placements)
    USING (country, chart_type, track_id, n)

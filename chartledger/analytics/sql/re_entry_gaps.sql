-- uses: numbered_placements
SELECT country, chart_type, track_id, p.feed_updated_at AS returned_at, p.chart_rank AS return_rank,
    max(e.feed_updated_at) AS last_seen_at,
    arg_max(e.chart_rank, e.n) AS last_rank,
    min(p.n - e.n) - 1 AS snapshots_away,
    min(p.snapshot_date - e.snapshot_date) AS days_away,
    bool_and(p.chart_rank < e.chart_rank) AS is_new_peak
FROM numbered_placements p JOIN numbered_placements e USING (country, chart_type, track_id)
WHERE e.n < p.n
GROUP BY 1, 2, 3, 4, 5
HAVING snapshots_away > 0

-- uses: numbered_placements, placed_snapshots
WITH paired AS (
    SELECT *, min(n) OVER (PARTITION BY country, chart_type, track_id) AS first_n
    FROM (SELECT country, chart_type, track_id, n, chart_rank FROM numbered_placements)
    FULL JOIN (
        SELECT country, chart_type, track_id, n + 1 AS n, chart_rank AS previous_chart_rank FROM numbered_placements
    ) USING (country, chart_type, track_id, n)
)
SELECT country, chart_type, feed_updated_at, track_id, chart_rank, previous_chart_rank,
    previous_chart_rank - chart_rank AS rank_change,
    CASE
        WHEN chart_rank IS NULL THEN 'dropped'
        WHEN rank_change IS NOT NULL THEN ['moved_down', 'unchanged', 'moved_up'][sign(rank_change) + 2]
        WHEN first_n < n THEN 're_entry'
        ELSE if(n = 1, 'baseline', 'first_observed')
    END AS movement_status
FROM paired JOIN placed_snapshots USING (country, chart_type, n)

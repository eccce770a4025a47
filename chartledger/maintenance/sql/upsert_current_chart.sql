-- uses: earlier_latest_placements, latest_placements
SELECT country, chart_type, track_id, a.chart_rank AS old_rank, b.chart_rank AS new_rank,
    CASE WHEN old_rank = new_rank THEN 'keep' WHEN old_rank != new_rank THEN 'update'
        WHEN new_rank IS NULL THEN 'delete' ELSE 'insert' END AS action
FROM earlier_latest_placements a FULL JOIN latest_placements b USING (country, chart_type, track_id)

-- uses: numbered_placements
SELECT country, chart_type, feed_updated_at, n, last_n, snapshot_date,
    min(ingested_at) AS first_ingested_at,
    count(*) AS track_count,
    first(track_id ORDER BY chart_rank, track_id) AS top_track_id,
    min(chart_rank) AS top_rank
FROM numbered_placements
GROUP BY ALL

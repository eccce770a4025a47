-- uses: stage_chart_entries
-- Every distinct entry with the ingestion times of its copies, any of which may stand for it.
SELECT country, chart_type, feed_updated_at, track_id, chart_rank, list(ingested_at) AS ingestion_times
FROM stage_chart_entries
WHERE country IS NOT NULL AND feed_updated_at IS NOT NULL AND track_id IS NOT NULL
GROUP BY ALL

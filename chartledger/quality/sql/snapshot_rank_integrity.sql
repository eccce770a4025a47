-- uses: stage_chart_entries
WITH counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY country, chart_type, feed_updated_at, chart_rank) AS at_rank,
        count(*) OVER (PARTITION BY country, chart_type, feed_updated_at, track_id) AS of_track
    FROM stage_chart_entries
    WHERE country IS NOT NULL AND feed_updated_at IS NOT NULL
)
SELECT country, chart_type, feed_updated_at, count(*) AS row_count, max(chart_rank) AS max_rank,
    greatest(max_rank, 0) - count(DISTINCT chart_rank) FILTER (chart_rank >= 1) AS missing_ranks,
    count(DISTINCT chart_rank) FILTER (at_rank > 1) AS repeated_ranks,
    count(DISTINCT track_id) FILTER (of_track > 1) AS repeated_tracks
FROM counted
GROUP BY 1, 2, 3
HAVING missing_ranks > 0 OR repeated_ranks > 0 OR repeated_tracks > 0

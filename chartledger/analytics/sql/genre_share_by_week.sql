-- uses: numbered_placements
SELECT country, chart_type, week, primary_genre, count(*) AS placement_count,
    count(DISTINCT track_id) AS track_count, min(chart_rank) AS best_rank,
    count(*) / sum(count(*)) OVER (PARTITION BY country, chart_type, week) AS share
FROM numbered_placements
GROUP BY 1, 2, 3, 4

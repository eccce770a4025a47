-- uses: numbered_placements
SELECT chart_type, snapshot_date,
    row_number() OVER (
        PARTITION BY chart_type, snapshot_date ORDER BY sum(51 - chart_rank) DESC, count(*) DESC, track_id
    ) AS global_rank,
    track_id, sum(51 - chart_rank)::BIGINT AS points, count(*) AS storefront_count
FROM (SELECT * FROM numbered_placements QUALIFY n = max(n) OVER (PARTITION BY country, chart_type, snapshot_date))
WHERE chart_rank <= 50
GROUP BY chart_type, snapshot_date, track_id
QUALIFY global_rank <= 50

-- uses: numbered_placements
WITH weeks AS (
    SELECT country, chart_type, week, track_id, count(*) AS appearances, sum(chart_rank)::BIGINT AS rank_sum,
        row_number() OVER (PARTITION BY country, chart_type, week ORDER BY appearances DESC, rank_sum, track_id)
            AS weekly_rank
    FROM numbered_placements
    GROUP BY 1, 2, 3, 4
)
SELECT * FROM weeks
LEFT JOIN (SELECT country, chart_type, week + 7 AS week, track_id, weekly_rank AS previous_weekly_rank FROM weeks)
    USING (country, chart_type, week, track_id)

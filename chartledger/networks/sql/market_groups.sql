-- uses: similar_charts
WITH RECURSIVE reach AS (
    SELECT country, chart_type, country AS reached FROM chart_placements
    UNION
    SELECT country, chart_type, if(reached = country_a, country_b, country_a)
    FROM reach JOIN similar_charts USING (chart_type)
    WHERE reached IN (country_a, country_b)
)
SELECT country, chart_type, min(reached) AS market_id, count(*) AS market_size FROM reach GROUP BY ALL

-- uses: debuts
-- How often a country's debut followed a track's first debut in another.
SELECT country, origin, count(*) AS weight
FROM (
    SELECT country, first(country) OVER (PARTITION BY chart_type, track_id ORDER BY feed_updated_at, country) AS origin
    FROM debuts
)
WHERE country != origin
GROUP BY ALL

-- uses: chart_placements
WITH flagged AS (
    SELECT *, [track_name, artist_name, primary_genre, content_advisory_rating] AS shown,
        shown IS DISTINCT FROM lag(shown) OVER (PARTITION BY country, chart_type, track_id ORDER BY feed_updated_at)
            AS differs
    FROM chart_placements
),
numbered AS (
    SELECT *,
        count(*) FILTER (differs) OVER (PARTITION BY country, chart_type, track_id ORDER BY feed_updated_at)
            AS version_number
    FROM flagged
)
SELECT country, chart_type, track_id, version_number, track_name, artist_name, primary_genre, content_advisory_rating,
    min(feed_updated_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY country, chart_type, track_id ORDER BY version_number) AS valid_to,
    count(*) AS placement_count
FROM numbered
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8

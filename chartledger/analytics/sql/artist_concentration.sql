-- uses: chart_placements
SELECT country, chart_type, feed_updated_at, count(*) AS artist_count,
    first(artist_id ORDER BY share DESC, artist_id) AS top_artist_id,
    max(share) AS top_artist_share, sum(share * share) AS concentration
FROM (
    SELECT country, chart_type, feed_updated_at, artist_id,
        count(*) / sum(count(*)) OVER (PARTITION BY country, chart_type, feed_updated_at) AS share
    FROM chart_placements
    WHERE artist_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
GROUP BY ALL

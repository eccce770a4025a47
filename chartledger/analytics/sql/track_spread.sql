-- uses: numbered_placements
SELECT chart_type, track_id, len(dates) AS storefront_count, origin_country, dates[1] AS first_date,
    dates[5] - dates[1] AS days_to_fifth, dates[-1] - dates[1] AS days_to_last
FROM (
    SELECT chart_type, track_id, first(country ORDER BY feed_updated_at, country) AS origin_country,
        list(snapshot_date ORDER BY feed_updated_at) AS dates
    FROM (SELECT * FROM numbered_placements QUALIFY n = min(n) OVER (PARTITION BY country, chart_type, track_id))
    GROUP BY ALL
)

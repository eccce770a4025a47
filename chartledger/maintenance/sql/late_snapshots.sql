-- uses: placed_snapshots
SELECT country, chart_type, s.feed_updated_at, s.first_ingested_at, max(known.feed_updated_at) AS newest_known_at,
    floor((epoch_us(s.first_ingested_at) - epoch_us(s.feed_updated_at)) / 1e6)::BIGINT AS delay_seconds
FROM placed_snapshots s JOIN placed_snapshots known USING (country, chart_type)
WHERE known.first_ingested_at < s.first_ingested_at AND known.feed_updated_at > s.feed_updated_at
GROUP BY 1, 2, 3, 4

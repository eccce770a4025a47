-- uses: placed_snapshots
SELECT lookup_id, feed_updated_at, l.snapshot_date - s.snapshot_date AS age_days, track_count, top_track_id
FROM snapshot_lookups l
LEFT JOIN placed_snapshots s
    ON s.country = lower(regexp_replace(l.country, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
    AND s.chart_type = regexp_replace(l.chart_type, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    AND s.snapshot_date <= l.snapshot_date
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY feed_updated_at DESC) = 1

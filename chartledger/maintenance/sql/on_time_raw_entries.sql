-- uses: late_snapshots
SELECT r.* EXCLUDE (feed_time, ingestion_time, staged_country, staged_chart_type, ingestion_date)
FROM typed_raw_entries r
ANTI JOIN late_snapshots s
    ON s.country = staged_country AND s.chart_type = staged_chart_type AND s.feed_updated_at = feed_time

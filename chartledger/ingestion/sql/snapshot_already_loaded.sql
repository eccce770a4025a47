-- uses: typed_raw_entries
SELECT lookup_id, count(r.country) AS row_count, count(r.country) > 0 AS already_loaded
FROM snapshot_lookups l
LEFT JOIN typed_raw_entries r
    ON r.country = l.country AND r.chart_type = l.chart_type AND r.ingestion_date = l.snapshot_date
GROUP BY 1

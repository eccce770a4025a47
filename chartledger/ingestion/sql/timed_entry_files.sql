-- uses: typed_raw_entries
-- with: raw_chart_entries = accepted_entry_files
SELECT file_name, status, country, chart_type, snapshot_date, feed_time FROM typed_raw_entries

-- uses: typed_raw_entries
-- with: raw_chart_entries = append_new_snapshots
SELECT * FROM typed_raw_entries

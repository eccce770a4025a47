-- uses: placement_movements
-- with: raw_chart_entries = on_time_raw_entries
SELECT * FROM placement_movements

-- uses: latest_placements
-- with: raw_chart_entries = earlier_raw_entries
SELECT * FROM latest_placements

-- uses: model_sizes_by_chart
-- with: raw_chart_entries = earlier_raw_entries
SELECT * FROM model_sizes_by_chart

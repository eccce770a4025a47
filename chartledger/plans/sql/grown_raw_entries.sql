-- uses: accepted_feed_entries
SELECT * FROM raw_chart_entries UNION ALL SELECT * FROM accepted_feed_entries

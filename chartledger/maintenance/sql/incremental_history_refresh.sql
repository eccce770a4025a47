-- uses: track_chart_history
SELECT * FROM track_chart_history

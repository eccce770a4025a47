-- uses: chart_snapshots
SELECT * FROM chart_snapshots

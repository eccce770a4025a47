-- uses: numbered_placements
SELECT * FROM numbered_placements QUALIFY n = min(n) OVER (PARTITION BY country, chart_type, track_id) AND n > 1

-- uses: latest_placements
SELECT * FROM latest_placements

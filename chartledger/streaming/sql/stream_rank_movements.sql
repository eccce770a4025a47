-- uses: placement_movements
SELECT * FROM placement_movements

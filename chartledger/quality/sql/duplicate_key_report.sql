-- uses: checked_keys
SELECT *, count(*) AS row_count FROM checked_keys GROUP BY ALL HAVING count(*) > 1

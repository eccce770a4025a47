-- uses: stage_chart_entries
WITH RECURSIVE titles AS (
    SELECT DISTINCT track_id, artist_id, nullif(lower(track_name), '') AS title
    FROM stage_chart_entries
    WHERE track_id IS NOT NULL
),
links AS (SELECT a.track_id AS reached, b.track_id AS linked FROM titles a JOIN titles b USING (artist_id, title)),
reach AS (
    SELECT track_id, track_id AS reached FROM titles
    UNION
    SELECT track_id, linked FROM reach JOIN links USING (reached)
)
SELECT track_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY 1

-- uses: inspected_feeds
WITH RECURSIVE read_values AS (
    SELECT *
    FROM (
        VALUES ('$', 'OBJECT'), ('$.feed', 'OBJECT'), ('$.feed.results', 'ARRAY'), ('$.feed.results[]', 'OBJECT'),
            ('$.feed.results[].genres', 'ARRAY'), ('$.feed.results[].genres[]', 'OBJECT')
    ) containers (path, kind)
),
nodes AS (
    SELECT file_name, modified_at, '$' AS path, document AS node FROM inspected_feeds WHERE status != 'malformed'
    UNION ALL
    SELECT file_name, modified_at, path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(if(kind = 'OBJECT', json_extract(node, '$.*'), json_extract(node, '$[*]')))
    FROM nodes JOIN read_values USING (path)
    WHERE json_type(node) = kind
),
typed AS (
    SELECT *,
        CASE json_type(node)
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
            ELSE coalesce(lower(json_type(node)), 'null')
        END AS type_name
    FROM nodes
)
SELECT path, type_name AS json_type, count(*) AS value_count, count(DISTINCT file_name) AS file_count,
    min(modified_at) AS first_seen_at, max(modified_at) AS last_seen_at,
    type_name IS NOT DISTINCT FROM lower(kind) OR type_name IN ('string', 'number') AND path SIMILAR TO (
        '\$\.feed\.(country|updated|title|results\[\]\.(id|name|artistName|artistId|releaseDate|kind|artistUrl|url'
        || '|artworkUrl100|contentAdvisoryRating|genres\[\]\.name))'
    ) AS is_read
FROM typed LEFT JOIN read_values USING (path)
GROUP BY path, type_name, kind

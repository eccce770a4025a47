-- uses: inspected_feeds
WITH lists AS MATERIALIZED (
    SELECT file_name, modified_at, json_extract(feed, '$.results[*]') AS results,
        feed ->> 'updated' AS feed_updated, feed ->> 'country' AS country, feed ->> 'title' AS chart_title
    FROM inspected_feeds
    WHERE status = 'ok'
),
listed AS (
    SELECT * EXCLUDE (results), unnest(results) AS result, generate_subscripts(results, 1) AS rank FROM lists
),
with_genres AS (
    SELECT *, [json_extract_string(g, '$.name') FOR g IN json_extract(result, '$.genres[*]')] AS genres FROM listed
)
SELECT strftime(modified_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ingested_at,
    feed_updated, country, chart_title, 'most-played-songs' AS chart_type, rank,
    result ->> 'id' AS track_id, result ->> 'name' AS track_name,
    result ->> 'artistName' AS artist_name, result ->> 'artistId' AS artist_id,
    result ->> 'releaseDate' AS release_date, result ->> 'kind' AS kind,
    genres[coalesce(list_position([g IS DISTINCT FROM 'Music' FOR g IN genres], true), 1)] AS primary_genre,
    result ->> 'artistUrl' AS artist_url, result ->> 'url' AS track_url, result ->> 'artworkUrl100' AS artwork_url,
    result ->> 'contentAdvisoryRating' AS content_advisory_rating,
    file_name AS source_file
FROM with_genres

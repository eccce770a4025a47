-- uses: inspected_feeds
SELECT file_name, status,
    feed ->> 'country' AS country, feed ->> 'updated' AS feed_updated, feed ->> 'title' AS chart_title,
    coalesce(json_array_length(feed, '$.results'), 0)::BIGINT AS result_count,
    sha256(payload) AS payload_sha256
FROM inspected_feeds

-- Every raw row with its chart and times as staging reads them.
WITH parts AS (
    SELECT *,
        regexp_extract(feed_updated,
            '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d\d? [A-Z][a-z]{2} \d{4} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d) '
                || '([+-])([01]\d|2[0-3])([0-5]\d)$',
            ['clock', 'sign', 'hours', 'minutes']) AS fed,
        regexp_extract(ingested_at,
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
            ['clock', 'sign', 'hours', 'minutes']) AS loaded
    FROM raw_chart_entries
),
timed AS (
    SELECT * EXCLUDE (fed, loaded),
        CASE WHEN fed.clock NOT LIKE '% 0000 %' THEN try_strptime(fed.clock, '%d %b %Y %H:%M:%S') END
            - to_minutes(TRY_CAST(fed.sign || fed.hours AS INT) * 60 + TRY_CAST(fed.sign || fed.minutes AS INT))
            AS feed_time,
        CASE WHEN loaded.clock NOT LIKE '0000%' THEN TRY_CAST(loaded.clock AS TIMESTAMP) END
            - to_minutes(coalesce(
                TRY_CAST(loaded.sign || loaded.hours AS INT) * 60 + TRY_CAST(loaded.sign || loaded.minutes AS INT), 0))
            AS ingestion_time
    FROM parts
)
SELECT *,
    lower(regexp_replace(country, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS staged_country,
    regexp_replace(chart_type, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS staged_chart_type,
    timezone('America/Chicago', timezone('UTC', ingestion_time))::DATE AS ingestion_date
FROM timed

WITH readings AS (
    SELECT record_id, try_strptime(
        regexp_extract(
            COLUMNS('^scheduled_|_time$|^wheels_|^ingest_ts$'),
            '^(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d|\d\d/\d\d/\d{4} ([01]\d|2[0-3])):[0-5]\d$'
        ),
        ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M']
    )
    FROM (SELECT * REPLACE (regexp_replace(ingest_ts, '(T.{8})Z$', '\1')
        AS ingest_ts) FROM {{normalized_feed}})
)
SELECT * REPLACE (timezone('UTC', ingest_ts) AS ingest_ts) FROM readings

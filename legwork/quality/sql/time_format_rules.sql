WITH outcomes AS (
    SELECT feed AS data_source, column_name, CASE
        WHEN coalesce(value, '') = '' THEN 'missing'
        WHEN NOT value[:10] SIMILAR TO '\d{4}-\d\d-\d\d' OR try_cast(value[:10] AS DATE) IS NULL
            THEN 'invalid'
        WHEN declared_type = 'date' THEN if(value[11:] = '', 'valid', 'invalid')
        WHEN NOT value[11:] SIMILAR TO 'T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?'
            THEN 'invalid'
        WHEN value[20:] = if(column_name = 'ingest_ts', 'Z', '') THEN 'valid'
        ELSE 'wrong_zone' END AS outcome
    FROM {{feed_values}} WHERE declared_type IN ('date', 'timestamp')
)
SELECT data_source, column_name,
    count(*) FILTER (outcome = 'missing') AS missing, count(*) FILTER (outcome = 'valid') AS valid,
    count(*) FILTER (outcome = 'wrong_zone') AS wrong_zone,
    count(*) FILTER (outcome = 'invalid') AS invalid
FROM outcomes GROUP BY ALL

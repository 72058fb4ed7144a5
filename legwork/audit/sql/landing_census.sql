WITH landed AS (
    SELECT object_date, if(object_key LIKE '%.csv', size_bytes, 0) AS bytes
    FROM {{dated_objects}} WHERE zone = 'raw'
), calendar AS (
    SELECT unnest(generate_series(min(object_date), max(object_date), INTERVAL 1 DAY))::DATE
        AS ingest_date
    FROM landed
)
SELECT ingest_date, count(object_date) AS object_count, count(*) FILTER (bytes > 0) AS csv_files,
    coalesce(sum(bytes), 0)::BIGINT AS csv_bytes, count(object_date) > 0 AS ready
FROM calendar LEFT JOIN landed ON object_date = ingest_date GROUP BY ALL

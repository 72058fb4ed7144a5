SELECT object_date AS run_date, count(*) FILTER (zone = 'processed') AS object_count,
    count(*) FILTER (parquet) AS parquet_files,
    sum(if(parquet, size_bytes, 0))::BIGINT AS parquet_bytes,
    count(DISTINCT steps[6]) FILTER (parquet AND len(steps) > 6 AND steps[6] LIKE 'origin=%')
        AS origin_count,
    CASE WHEN object_count = 0 THEN 'no_objects' WHEN parquet_files = 0 THEN 'no_parquet' ELSE 'ok' END
        AS status
FROM (
    SELECT *, string_split(object_key, '/') AS steps,
        zone = 'processed' AND object_key LIKE '%.parquet' AS parquet
    FROM {{dated_objects}}
) GROUP BY object_date

-- Of a table called stored, which the including statement defines.
SELECT year, month, day, origin, count(*) AS row_count,
    sum(arr_delay_minutes)::BIGINT AS total_arr_delay, max(ingest_ts) AS last_ingest_ts
FROM stored GROUP BY ALL

SELECT zone, date_trunc('month', object_date)::DATE AS month_start, count(*) AS object_count,
    sum(size_bytes)::BIGINT AS total_bytes, count(*) FILTER (expired) AS expired_objects,
    sum(if(expired, size_bytes, 0))::BIGINT AS expired_bytes
FROM (
    SELECT *, if(zone = 'raw', DATE '2026-03-17' - object_date > 90,
        object_date < DATE '2025-03-17')
        AS expired
    FROM {{dated_objects}}
) GROUP BY ALL

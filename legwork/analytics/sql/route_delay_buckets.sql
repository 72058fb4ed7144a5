SELECT route, delay_bucket, count(*) AS flights, sum(arr_delay_minutes)::BIGINT AS total_delay
FROM {{curated_legs}} WHERE NOT cancelled AND NOT diverted GROUP BY ALL

SELECT origin,
    row_number() OVER (PARTITION BY origin ORDER BY sum(arr_delay_minutes) DESC, dest)::INT
        AS place,
    dest, count(*) AS late_legs, sum(arr_delay_minutes)::BIGINT AS late_minutes,
    late_minutes / sum(late_minutes) OVER (PARTITION BY origin) AS origin_share
FROM {{completed_legs}} WHERE late AND dest IS NOT NULL
GROUP BY origin, dest QUALIFY place <= 3

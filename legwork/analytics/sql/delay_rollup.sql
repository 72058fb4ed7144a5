SELECT (4 - bit_count(grouping(year, month, day, origin)))::INT AS depth, year, month, day, origin,
    count(*) FILTER (delay_bucket = 'on_time') AS on_time,
    count(*) FILTER (delay_bucket = '0-15') AS delay_0_15,
    count(*) FILTER (delay_bucket = '16-60') AS delay_16_60,
    count(*) FILTER (delay_bucket = '60+') AS delay_over_60,
    sum(arr_delay_minutes)::BIGINT AS total_delay
FROM {{curated_legs}} WHERE NOT cancelled AND NOT diverted
GROUP BY ROLLUP (year, month, day, origin)

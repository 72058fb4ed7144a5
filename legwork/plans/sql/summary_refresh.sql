WITH rerun AS {{curated_resends}},
stored AS (FROM rerun UNION ALL FROM {{curated_legs}}
    ANTI JOIN rerun USING (year, month, day, origin))
SELECT flight_date, airline_code, route, count(*) AS legs,
    count(*) FILTER (cancelled) AS cancelled_legs, count(*) FILTER (delay > 15) AS late_legs,
    sum(delay)::BIGINT AS total_arr_delay, max(delay) AS worst_arr_delay
FROM (SELECT *, if(NOT cancelled AND NOT diverted, arr_delay_minutes, NULL) AS delay FROM stored)
GROUP BY ALL

WITH legs AS (
    SELECT airline_code, origin, dest, scheduled_dep, dep_time, scheduled_arr, arr_time,
        count(*) AS n
    FROM {{standardized_legs}}
    WHERE NOT cancelled AND NOT diverted AND (origin = dest) IS NOT TRUE GROUP BY ALL
)
SELECT inbound.dest AS airport, inbound.airline_code,
    sum(inbound.n * onward.n)::BIGINT AS connections,
    sum(if(onward.dep_time < inbound.arr_time + INTERVAL 30 MINUTE, inbound.n * onward.n,
    0))::BIGINT
        AS missed
FROM legs inbound JOIN legs onward
    ON onward.airline_code = inbound.airline_code AND onward.origin = inbound.dest
    AND onward.scheduled_dep BETWEEN inbound.scheduled_arr + INTERVAL 45 MINUTE
        AND inbound.scheduled_arr + INTERVAL 120 MINUTE
GROUP BY ALL

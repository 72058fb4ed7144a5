WITH RECURSIVE usable AS MATERIALIZED (
    SELECT flight_date, origin, dest, dep_time, arr_time, count(*) AS n FROM {{standardized_legs}}
    WHERE NOT cancelled AND NOT diverted AND origin IS NOT NULL AND dest IS NOT NULL
        AND arr_time >= dep_time - INTERVAL 12 HOUR
    GROUP BY ALL
), hub AS (
    SELECT origin FROM usable GROUP BY origin ORDER BY sum(n) DESC, origin LIMIT 1
), arrivals AS (
    SELECT flight_date AS travel_date, dest AS airport, arr_time AS arrived FROM usable
    WHERE origin = (FROM hub) AND dep_time >= flight_date + INTERVAL 6 HOUR
    UNION
    SELECT travel_date, dest, min(arr_time)
    FROM arrivals JOIN usable
        ON flight_date = travel_date AND origin = airport
            AND dep_time >= arrived + INTERVAL 45 MINUTE
    GROUP BY ALL
)
SELECT travel_date, airport, min(arrived) AS earliest_arr
FROM arrivals WHERE airport <> (FROM hub) GROUP BY ALL

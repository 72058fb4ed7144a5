WITH legs AS (FROM {{cleaned_legs}} WHERE flight_date IS NOT NULL),
outbound AS (
    SELECT origin AS airport, flight_date, count(*) AS n, count(*) FILTER (cancelled) AS cancelled,
        avg(dep_delay_minutes) FILTER (NOT legs.cancelled) AS mean_dep_delay
    FROM legs GROUP BY ALL
), inbound AS (
    SELECT dest AS airport, flight_date, count(*) AS n,
        avg(arr_delay_minutes) FILTER (NOT cancelled AND NOT diverted) AS mean_arr_delay
    FROM legs WHERE dest IS NOT NULL GROUP BY ALL
)
SELECT airport, flight_date, coalesce(outbound.n, 0) AS departures,
    coalesce(inbound.n, 0) AS arrivals,
    coalesce(cancelled, 0) AS cancelled_departures, mean_dep_delay, mean_arr_delay
FROM outbound FULL JOIN inbound USING (airport, flight_date)

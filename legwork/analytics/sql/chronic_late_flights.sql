WITH late_legs AS (
    SELECT *, flight_date - dense_rank() OVER (
        PARTITION BY airline_code, flight_number, origin, dest ORDER BY flight_date
    )::INT AS streak
    FROM {{completed_legs}}
    WHERE late AND COLUMNS('^(airline_code|flight_number|dest|flight_date)$') IS NOT NULL
)
SELECT airline_code, flight_number, origin, dest,
    min(flight_date) AS first_date, max(flight_date) AS last_date,
    (last_date - first_date + 1)::INT AS late_days, max(arr_delay_minutes) AS worst_delay
FROM late_legs GROUP BY airline_code, flight_number, origin, dest, streak HAVING late_days >= 3

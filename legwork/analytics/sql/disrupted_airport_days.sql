WITH days AS (
    SELECT origin, flight_date, avg(dep_delay_minutes) AS mean_delay
    FROM {{cleaned_legs}}
    WHERE NOT cancelled AND flight_date IS NOT NULL AND dep_delay_minutes IS NOT NULL GROUP BY ALL
)
SELECT days.*,
    if(count(past.origin) >= 5, avg(past.mean_delay), NULL) AS baseline,
    if(count(past.origin) >= 5, stddev_samp(past.mean_delay), NULL) AS spread,
    coalesce(days.mean_delay > baseline + 3 * spread, false) AS disrupted
FROM days LEFT JOIN days past
    ON past.origin = days.origin AND past.flight_date BETWEEN days.flight_date - 14
        AND days.flight_date - 1
GROUP BY days.origin, days.flight_date, days.mean_delay

-- A reading takes the offset of three hours before if that gives an earlier instant at which the
-- clock shows the same, which happens only when a clock change repeats it.
WITH zones AS (FROM airports WHERE time_zone IN (SELECT name FROM pg_timezone_names())),
legs AS {{cleaned_legs}},
readings AS (
    SELECT airport_code, reading, timezone(time_zone, reading) AS plain,
        timezone(time_zone, reading - INTERVAL 3 HOUR) + INTERVAL 3 HOUR AS carried,
        if(timezone(time_zone, carried) = reading, carried, plain) AS instant
    FROM (
        SELECT origin AS airport_code, scheduled_dep AS reading FROM legs
        UNION SELECT dest, scheduled_arr FROM legs
    ) JOIN zones USING (airport_code)
)
SELECT flight_date, origin, dest, airline_code, flight_number, scheduled_dep,
    dep.instant AS dep_utc, arr.instant AS arr_utc,
    trunc((epoch(arr_utc) - epoch(dep_utc)) / 60)::BIGINT AS block_minutes
FROM legs
LEFT JOIN readings dep ON dep.airport_code = origin AND dep.reading = scheduled_dep
LEFT JOIN readings arr ON arr.airport_code = dest AND arr.reading = scheduled_arr

WITH legs AS {{latest_leg_versions}}
SELECT gone.flight_date, gone.origin, gone.dest, gone.airline_code, gone.flight_number,
    gone.scheduled_dep, later.airline_code AS next_airline_code,
    later.flight_number AS next_flight_number, later.dep_time AS next_dep_time,
    (epoch_us(later.arr_time) - epoch_us(gone.scheduled_arr)) // 60000000 AS lost_minutes
FROM (SELECT *, row_number() OVER () AS leg FROM legs WHERE cancelled) gone
LEFT JOIN (
    FROM legs WHERE NOT cancelled AND NOT diverted AND arr_time IS NOT NULL AND origin <> 'UNK'
) later ON later.origin = gone.origin AND later.dest = gone.dest
    AND later.dep_time >= gone.scheduled_dep
QUALIFY 1 = row_number() OVER (
    PARTITION BY gone.leg
    ORDER BY later.dep_time, later.arr_time, later.airline_code NULLS FIRST,
        later.flight_number NULLS FIRST
)

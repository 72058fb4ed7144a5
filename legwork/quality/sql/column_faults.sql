-- Delivered legs with empty text as null, and each rule's verdict on each of its columns.
WITH legs AS (
    SELECT * REPLACE (
        nullif(airline_code, '') AS airline_code, nullif(flight_number, '') AS flight_number,
        nullif(origin, '') AS origin, nullif(dest, '') AS dest,
        nullif(cancellation_code, '') AS cancellation_code, nullif(data_source, '') AS data_source
    ), flight_legs AS delivered
    FROM flight_legs
)
SELECT delivered.*, [
    ('not_null', 'flight_date', NULL, flight_date IS NULL),
    ('not_null', 'airline_code', NULL, airline_code IS NULL),
    ('not_null', 'flight_number', NULL, flight_number IS NULL),
    ('not_null', 'origin', NULL, origin IS NULL),
    ('not_null', 'dest', NULL, dest IS NULL),
    ('not_null', 'scheduled_dep', NULL, scheduled_dep IS NULL),
    ('not_null', 'scheduled_arr', NULL, scheduled_arr IS NULL),
    ('not_null', 'cancelled', NULL, cancelled IS NULL),
    ('not_null', 'diverted', NULL, diverted IS NULL),
    ('not_null', 'data_source', NULL, data_source IS NULL),
    ('airline_format', 'airline_code', airline_code, NOT airline_code SIMILAR TO '[A-Z]{2,3}'),
    ('airport_format', 'origin', origin, NOT origin SIMILAR TO '[A-Z]{3}'),
    ('airport_format', 'dest', dest, NOT dest SIMILAR TO '[A-Z]{3}'),
    ('ranges', 'taxi_out_minutes', taxi_out_minutes::TEXT, taxi_out_minutes < 0),
    ('ranges', 'taxi_in_minutes', taxi_in_minutes::TEXT, taxi_in_minutes < 0),
    ('ranges', 'air_time_minutes', air_time_minutes::TEXT, air_time_minutes < 0),
    ('ranges', 'distance_miles', distance_miles::TEXT, distance_miles <= 0),
    ('dep_delay', 'dep_delay_minutes', NULL,
        coalesce(dep_delay_minutes, 0.5) <> round(epoch(dep_time - scheduled_dep) / 60)),
    ('arr_delay', 'arr_delay_minutes', NULL,
        coalesce(arr_delay_minutes, 0.5) <> round(epoch(arr_time - scheduled_arr) / 60)),
    ('cancellation_code', 'cancellation_code', cancellation_code,
        cancelled AND coalesce(cancellation_code, '') NOT IN ('WX', 'MX', 'ATC', 'NA')
        OR NOT cancelled AND cancellation_code IS NOT NULL),
    ('status_nulls', 'dep_delay_minutes', NULL, cancelled AND dep_delay_minutes IS NOT NULL),
    ('status_nulls', 'arr_time', NULL, cancelled AND arr_time IS NOT NULL)
]::STRUCT(rule TEXT, column_name TEXT, bad_value TEXT, bad BOOLEAN)[] AS checks
FROM legs

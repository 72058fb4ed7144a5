WITH flight_legs AS {{typed_feed}}
SELECT record_id, origin, dest, tail_number, cancelled, remarks, route,
    'on_time' AS delay_bucket, year, month, day
FROM {{stored_run}}

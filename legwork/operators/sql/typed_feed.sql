WITH normalized AS {{normalized_feed}}
FROM (
    WITH text_legs AS (FROM normalized)
    SELECT normalized.* REPLACE (
        dates.flight_date AS flight_date,
        times.scheduled_dep AS scheduled_dep,
        times.dep_time AS dep_time,
        integers.dep_delay_minutes AS dep_delay_minutes,
        times.scheduled_arr AS scheduled_arr,
        times.arr_time AS arr_time,
        integers.arr_delay_minutes AS arr_delay_minutes,
        flags.cancelled AS cancelled,
        flags.diverted AS diverted,
        times.wheels_off AS wheels_off,
        times.wheels_on AS wheels_on,
        integers.taxi_out_minutes AS taxi_out_minutes,
        integers.taxi_in_minutes AS taxi_in_minutes,
        integers.air_time_minutes AS air_time_minutes,
        integers.distance_miles AS distance_miles,
        times.ingest_ts AS ingest_ts
    )
    FROM normalized
    JOIN {{feed_integers}} integers USING (record_id)
    JOIN {{feed_dates}} dates USING (record_id)
    JOIN {{feed_times}} times USING (record_id)
    JOIN {{feed_flags}} flags USING (record_id)
)

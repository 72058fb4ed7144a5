-- Cleaned legs, with a rank that is higher for the version that should win.
SELECT *, row_number() OVER (
    ORDER BY ingest_ts NULLS FIRST, airline_name NULLS FIRST, tail_number NULLS FIRST,
        origin_city NULLS FIRST, dest_city NULLS FIRST, dep_time NULLS FIRST,
        dep_delay_minutes NULLS FIRST, scheduled_arr NULLS FIRST, arr_time NULLS FIRST,
        arr_delay_minutes NULLS FIRST, cancelled NULLS FIRST, cancellation_code NULLS FIRST,
        diverted NULLS FIRST, wheels_off NULLS FIRST, wheels_on NULLS FIRST,
        taxi_out_minutes NULLS FIRST, taxi_in_minutes NULLS FIRST, air_time_minutes NULLS FIRST,
        distance_miles NULLS FIRST, equipment NULLS FIRST, data_source NULLS FIRST
) AS version_rank,
    row(flight_date, origin, dest, airline_code, flight_number, scheduled_dep) AS leg_key
FROM {{cleaned_legs}}

SELECT flight_date, origin, dest, airline_code, flight_number, scheduled_dep,
    arr_delay_minutes, delay_bucket
FROM {{curated_legs}}

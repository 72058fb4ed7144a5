SELECT flight_date, origin, dest, airline_code, flight_number, scheduled_dep,
    make_date(year, month, day) AS ingest_date, year, month, day
FROM {{curated_legs}}

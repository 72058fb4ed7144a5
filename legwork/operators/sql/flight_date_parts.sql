SELECT flight_date, origin, dest, airline_code, flight_number, scheduled_dep,
    year(flight_date)::INT AS year, month(flight_date)::INT AS month, day(flight_date)::INT AS day
FROM {{cleaned_legs}}

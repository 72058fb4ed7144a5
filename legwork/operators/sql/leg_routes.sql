SELECT flight_date, origin, dest, airline_code, flight_number, scheduled_dep,
    concat_ws('→', origin, dest) AS route
FROM {{standardized_legs}}

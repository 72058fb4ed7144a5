SELECT flight_date, origin, dest, airline_code, flight_number, scheduled_dep,
    count(*) AS row_count,
    count(DISTINCT row(*COLUMNS(* EXCLUDE (ingest_ts, ingest_date)))) AS version_count,
    count(DISTINCT ingest_date) AS landing_count
FROM flight_legs GROUP BY ALL HAVING count(*) > 1

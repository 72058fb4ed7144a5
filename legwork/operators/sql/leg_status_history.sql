WITH loads AS (
    SELECT row(flight_date, origin, dest, airline_code, flight_number, scheduled_dep) AS leg_key, *
    FROM (FROM {{cleaned_legs}} UNION ALL FROM {{cleaned_resends}})
    QUALIFY row_number() OVER (
        PARTITION BY leg_key, ingest_ts
        ORDER BY arr_delay_minutes DESC NULLS LAST, cancelled DESC NULLS LAST
    ) = 1
), changes AS (
    FROM loads WINDOW leg AS (PARTITION BY leg_key ORDER BY ingest_ts NULLS FIRST)
    QUALIFY row_number() OVER leg = 1
        OR arr_delay_minutes IS DISTINCT FROM lag(arr_delay_minutes) OVER leg
        OR cancelled IS DISTINCT FROM lag(cancelled) OVER leg
)
SELECT flight_date, origin, dest, airline_code, flight_number, scheduled_dep,
    arr_delay_minutes, cancelled, ingest_ts AS valid_from,
    lead(ingest_ts) OVER (PARTITION BY leg_key ORDER BY ingest_ts NULLS FIRST) AS valid_to
FROM changes

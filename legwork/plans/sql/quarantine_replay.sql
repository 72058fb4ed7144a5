WITH judged AS MATERIALIZED (
    SELECT * EXCLUDE (checks, rules_broken, failing), failing AS held, row_number() OVER () AS id
    FROM {{checked_legs}}
), mended AS (
    FROM (WITH flight_legs AS (FROM judged WHERE held) FROM {{repaired_legs}})
), released AS (
    FROM (WITH flight_legs AS (FROM mended) FROM {{checked_legs}}) WHERE NOT failing
), stored AS (
    SELECT 'curated' AS stored_in, * FROM (
        WITH flight_legs AS (FROM judged WHERE NOT held UNION ALL BY NAME FROM released)
        FROM {{cleaned_legs}}
    )
    UNION ALL BY NAME
    SELECT 'quarantine' AS stored_in, * FROM judged ANTI JOIN released USING (id) WHERE held
)
SELECT stored_in, ingest_date, flight_date, origin, dest, airline_code, flight_number,
    scheduled_dep, dep_delay_minutes, arr_delay_minutes, cancellation_code
FROM stored

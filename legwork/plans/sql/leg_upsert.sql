WITH versions AS (
    SELECT *, false AS resent FROM {{latest_leg_versions}}
    UNION ALL
    SELECT *, true FROM (WITH flight_legs AS (FROM resent_legs) FROM {{latest_leg_versions}})
)
SELECT * EXCLUDE (versions, resent),
    CASE WHEN NOT resent THEN 'kept' WHEN count(*) OVER leg = 1 THEN 'inserted' ELSE 'updated' END
        AS action
FROM versions
WINDOW leg AS (PARTITION BY flight_date, origin, dest, airline_code, flight_number, scheduled_dep)
QUALIFY row_number() OVER (leg ORDER BY ingest_ts DESC NULLS LAST, resent) = 1

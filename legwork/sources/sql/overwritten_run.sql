WITH rerun AS (WITH flight_legs AS (FROM resent_legs) FROM {{stored_run}})
FROM rerun UNION ALL FROM {{stored_run}} ANTI JOIN rerun USING (origin)

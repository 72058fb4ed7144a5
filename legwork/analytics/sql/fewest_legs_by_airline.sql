WITH RECURSIVE routes AS MATERIALIZED (
    SELECT DISTINCT airline_code, origin, dest FROM {{standardized_legs}}
    WHERE NOT cancelled AND airline_code IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
), walks AS (
    SELECT *, 1 AS legs FROM routes
    UNION
    SELECT walks.airline_code, walks.origin, routes.dest, legs + 1
    FROM walks JOIN routes ON routes.airline_code = walks.airline_code
        AND routes.origin = walks.dest
    WHERE legs < (SELECT count(DISTINCT origin) FROM routes)
)
SELECT airline_code, origin, dest, min(legs) AS legs FROM walks WHERE origin <> dest GROUP BY ALL

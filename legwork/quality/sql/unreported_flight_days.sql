WITH reported AS (
    SELECT DISTINCT airline_code, flight_number, origin, dest, flight_date
    FROM {{cleaned_legs}}
    WHERE COLUMNS('^(airline_code|flight_number|dest|flight_date)$') IS NOT NULL
), complete AS (
    SELECT flight_date FROM reported GROUP BY flight_date
    QUALIFY 2 * count(*) >= max(count(*)) OVER ()
), flights AS (
    SELECT * EXCLUDE (flight_date), list_sort(list(flight_date)) AS days FROM reported GROUP BY ALL
), gaps AS (
    SELECT * EXCLUDE (days), unnest(days) + 1 AS first_date, unnest(days[2:]) AS resumed
    FROM flights
    WHERE len(days) >= 7 AND 4 * len([d FOR d IN days IF d + 1 IN days]) >= 3 * (len(days) - 1)
), bounded AS (
    SELECT *, coalesce(resumed - 1, (SELECT max(flight_date) FROM complete)) AS last_date FROM gaps
)
SELECT * EXCLUDE (resumed), (last_date - first_date + 1)::INT AS missing_days,
    resumed IS NULL AS ongoing
FROM bounded WHERE missing_days > 0

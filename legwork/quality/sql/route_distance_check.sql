WITH measured AS (
    SELECT a.airport_code AS origin, b.airport_code AS dest, distance_miles,
        2 * 3958.8 * asin(sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * sin(radians(b.longitude - a.longitude) / 2) ** 2
        )) AS great_circle_miles
    FROM flight_legs legs
    JOIN airports a ON a.airport_code = upper(trim(legs.origin, ' '))
    JOIN airports b ON b.airport_code = upper(trim(legs.dest, ' '))
)
SELECT origin, dest, great_circle_miles, count(*) AS checked,
    count(*) FILTER (abs(distance_miles - great_circle_miles) > 1 + 0.05 * great_circle_miles)
        AS mismatches
FROM measured WHERE distance_miles IS NOT NULL AND great_circle_miles IS NOT NULL GROUP BY ALL

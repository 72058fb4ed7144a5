WITH taxiing AS (
    SELECT origin, dep_time, wheels_off, count(*) AS n
    FROM {{cleaned_legs}} WHERE dep_time < wheels_off GROUP BY ALL
), moments AS (
    SELECT origin, moment, departures, sum(n) AS queue
    FROM (SELECT origin, dep_time AS moment, sum(n) AS departures FROM taxiing GROUP BY ALL)
    JOIN taxiing USING (origin)
    WHERE dep_time <= moment AND moment < wheels_off GROUP BY ALL
)
SELECT origin, moment::DATE AS dep_date, sum(departures)::BIGINT AS departures,
    max(queue)::BIGINT AS peak_taxiing, first(moment ORDER BY queue DESC, moment) AS peak_at
FROM moments GROUP BY ALL

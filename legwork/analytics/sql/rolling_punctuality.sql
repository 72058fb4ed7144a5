WITH legs AS (SELECT route, flight_date, late::INT AS late FROM {{completed_legs}})
SELECT route, days.flight_date,
    count(*) FILTER (days.flight_date - legs.flight_date < 7) AS legs_7d,
    avg(late) FILTER (days.flight_date - legs.flight_date < 7) AS late_rate_7d,
    avg(late) FILTER (days.flight_date - legs.flight_date >= 7) AS previous_rate_7d
FROM (SELECT DISTINCT route, flight_date FROM legs) days JOIN legs USING (route)
WHERE days.flight_date - legs.flight_date BETWEEN 0 AND 13
GROUP BY ALL

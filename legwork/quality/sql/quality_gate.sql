WITH legs AS (
    SELECT ingest_date, rules_broken, count(*) OVER (
        PARTITION BY ingest_date, flight_date, origin, dest, airline_code, flight_number,
            scheduled_dep
    ) AS copies
    FROM {{checked_legs}}
), counts AS (
    SELECT ingest_date, rule, count(*) AS checked,
        count(*) FILTER (rule IN rules_broken OR rule = 'unique_key' AND copies > 1) AS failed
    FROM legs, (SELECT unnest(rule_names || ['unique_key']) AS rule FROM {{rule_names}})
    GROUP BY ALL
)
SELECT *, bool_and(failed = 0 OR rule = 'status_nulls')
    OVER (PARTITION BY ingest_date) AS gate_passed
FROM counts

SELECT ingest_date, count(*) FILTER (NOT failing) AS loaded_rows,
    count(*) FILTER (NOT failing AND len(rules_broken) > 0) AS warned_rows,
    count(*) FILTER (failing) AS quarantined_rows
FROM {{checked_legs}} GROUP BY ALL

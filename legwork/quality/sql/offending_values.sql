SELECT column_name, bad_value, count(*) AS row_count,
    min(ingest_date) AS first_seen, max(ingest_date) AS last_seen
FROM (SELECT ingest_date, unnest(checks, recursive := true) FROM {{column_faults}})
WHERE bad AND rule NOT IN ('dep_delay', 'arr_delay', 'status_nulls')
GROUP BY ALL

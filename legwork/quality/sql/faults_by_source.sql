SELECT data_source, count(*) AS checked, rule, column_name, count(*) FILTER (bad) AS failed
FROM (SELECT data_source, unnest(checks, recursive := true) FROM {{column_faults}})
GROUP BY ALL

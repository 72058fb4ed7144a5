SELECT ingest_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    min(try_cast(value AS INT)) FILTER (declared_type = 'integer') AS min_value,
    max(try_cast(value AS INT)) FILTER (declared_type = 'integer') AS max_value,
    max(length(value)::INT) FILTER (declared_type = 'string') AS max_length
FROM (SELECT ingest_date, COLUMNS(* EXCLUDE (ingest_date))::TEXT FROM flight_legs)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ingest_date))))
JOIN {{contract_fields}} USING (column_name)
GROUP BY ALL

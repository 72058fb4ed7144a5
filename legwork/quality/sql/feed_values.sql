-- The untyped feed with one row per record and contract column.
SELECT record_id, feed, column_name, declared_type, value
FROM (SELECT *, data_source AS feed FROM text_legs)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, feed, ingest_date)))
    )
JOIN {{contract_fields}} USING (column_name)

-- The contract's columns with their position and type, taken from the typed dataset.
SELECT row_number() OVER () AS position, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' ELSE lower(split_part(column_type, ' ', 1)) END
        AS declared_type
FROM (DESCRIBE SELECT * EXCLUDE (ingest_date) FROM flight_legs)

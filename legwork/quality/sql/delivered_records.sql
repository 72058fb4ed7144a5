-- Each non-empty line after a header, split into fields, with the reason if it is malformed.
WITH records AS (
    SELECT *, [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1)
    ] AS fields
    FROM drop_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id) AND line_text <> ''
), misfits AS (
    SELECT file_id, line_no, arg_min(column_name, position) AS column_name
    FROM (SELECT *, fields[position] AS field FROM records, {{contract_fields}})
    WHERE field IS NOT NULL AND NOT CASE declared_type
        WHEN 'string' THEN true
        WHEN 'boolean' THEN lower(field) IN ('true', 'false')
        WHEN 'integer' THEN field SIMILAR TO '[+-]?\d+' AND try_cast(field AS INT) IS NOT NULL
        WHEN 'date' THEN field SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(field AS DATE) IS NOT NULL
        ELSE field[:19] SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
            AND try_cast(field[:10] AS DATE) IS NOT NULL
            AND field[20:] = if(column_name = 'ingest_ts', 'Z', '') END
    GROUP BY ALL
)
SELECT records.*, if(len(fields) <> 27, 'field_count', column_name) AS reason
FROM records LEFT JOIN misfits USING (file_id, line_no)

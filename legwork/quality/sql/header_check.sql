WITH headers AS (
    SELECT file_id, file_path,
        coalesce(string_split(lower(arg_min(line_text, line_no)), ','), []) AS fields
    FROM drop_files LEFT JOIN drop_lines USING (file_id)
    WHERE file_path LIKE '%.csv' GROUP BY file_id, file_path
)
SELECT file_id, file_path, len(fields)::INT AS field_count, len(fields) = 27 AS ok,
    fields = names AS names_match,
    coalesce(array_to_string([name FOR name IN names IF name NOT IN fields], ','), '')
        AS missing_names
FROM headers, (SELECT list(column_name ORDER BY position) AS names FROM {{contract_fields}})

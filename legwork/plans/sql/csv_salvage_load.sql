SELECT file_id, line_no, line_text, reason
FROM {{delivered_records}} JOIN {{header_check}} USING (file_id)
WHERE names_match AND reason IS NOT NULL

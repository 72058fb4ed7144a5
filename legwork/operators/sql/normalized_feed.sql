SELECT record_id,
    nullif(regexp_replace(
        trim(COLUMNS(* EXCLUDE (record_id, ingest_date)), ' '), '(?i)^(na|n/a|null|none|nan)$', ''
    ), ''),
    ingest_date
FROM text_legs

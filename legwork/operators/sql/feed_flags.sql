SELECT record_id, list_transform(
    [lower(trim(COLUMNS('^(cancelled|diverted)$'), ' '))],
    lambda text: CASE WHEN text IN ('1', 'true', 't', 'yes', 'y') THEN true
                      WHEN text IN ('0', 'false', 'f', 'no', 'n') THEN false END
)[1]
FROM text_legs

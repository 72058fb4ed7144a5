SELECT record_id, list_transform(
    [regexp_replace(COLUMNS('_minutes$|_miles$'), '[,[:space:]]', '', 'g')],
    lambda text: CASE
        WHEN regexp_full_match(text, '[+-]?\.[0-9]*') THEN 0
        WHEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]*)?')
            THEN try_cast(split_part(text, '.', 1) AS INT) END
)[1]
FROM text_legs

SELECT record_id, try_cast(regexp_extract(
    regexp_replace(COLUMNS('_minutes$|_miles$'), '[,[:space:]]', '', 'g'),
    '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
) AS DOUBLE)
FROM text_legs

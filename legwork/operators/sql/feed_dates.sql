SELECT record_id, CASE
    WHEN regexp_full_match(flight_date, '\d{4}-\d\d-\d\d|\d{8}|\d\d/\d\d/\d{4}')
    THEN try_strptime(flight_date, ['%Y-%m-%d', '%Y%m%d', '%m/%d/%Y'])::DATE END AS flight_date
FROM {{normalized_feed}}

FROM {{curated_legs}}
WHERE arr_delay_minutes > 60
    AND make_date(year, month, day) = (SELECT max(ingest_date) FROM flight_legs)

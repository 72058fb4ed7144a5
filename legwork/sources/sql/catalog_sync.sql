SELECT year, month, day, origin,
    if(make_date(year, month, day) = (SELECT max(ingest_date) FROM flight_legs), 2, 1) AS found_in,
    count(*) AS row_count
FROM {{curated_legs}} GROUP BY year, month, day, origin

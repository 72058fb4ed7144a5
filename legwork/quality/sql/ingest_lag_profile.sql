SELECT DISTINCT data_source, (ingest_date - flight_date)::INT AS lag_days,
    count(*) OVER (PARTITION BY data_source, lag_days) AS row_count,
    cume_dist() OVER (PARTITION BY data_source ORDER BY lag_days) AS landed_share
FROM {{cleaned_legs}} WHERE flight_date IS NOT NULL

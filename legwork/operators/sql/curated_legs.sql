SELECT * EXCLUDE (ingest_date) REPLACE (coalesce(origin, 'UNK') AS origin),
    concat_ws('→', legs.origin, dest) AS route,
    CASE WHEN arr_delay_minutes > 60 THEN '60+'
         WHEN arr_delay_minutes > 15 THEN '16-60'
         WHEN arr_delay_minutes > 0 THEN '0-15'
         ELSE 'on_time' END AS delay_bucket,
    year(ingest_date)::INT AS year, month(ingest_date)::INT AS month, day(ingest_date)::INT AS day
FROM {{standardized_legs}} legs

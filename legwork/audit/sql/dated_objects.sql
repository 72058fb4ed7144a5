-- The stored objects that lie in a real day's folder of either zone.
FROM (
    SELECT *, 'raw' AS zone, try_cast(
        regexp_extract(object_key, '^raw/legs/ingest_date=(\d{4}-\d\d-\d\d)/', 1) AS DATE
    ) AS object_date
    FROM store_objects
    UNION ALL
    SELECT *, 'processed', try_strptime(
        regexp_extract(object_key, '^processed/legs/(year=\d{4}/month=\d\d?/day=\d\d?)/', 1),
        'year=%Y/month=%m/day=%d'
    )::DATE
    FROM store_objects
) WHERE object_date IS NOT NULL

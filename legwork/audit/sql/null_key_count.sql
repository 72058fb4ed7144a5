WITH delivered AS (SELECT *, origin IS NULL AS null_as_delivered FROM flight_legs)
SELECT ingest_date, count(*) AS row_count, count(*) FILTER (null_as_delivered) AS raw_null_origins,
    count(*) FILTER (origin IS NULL OR origin = 'UNK') AS unknown_origins,
    count(*) FILTER (dest IS NULL) AS null_dests,
    count(*) FILTER (origin IS NULL AND dest IS NULL) AS empty_routes,
    0::BIGINT AS null_partition_keys
FROM (WITH flight_legs AS (FROM delivered) FROM {{standardized_legs}})
GROUP BY ingest_date

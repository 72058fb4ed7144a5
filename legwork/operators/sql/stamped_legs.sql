SELECT * REPLACE (coalesce(ingest_ts, TIMESTAMPTZ '2026-03-17 02:00:00+00') AS ingest_ts),
    flight_legs.ingest_ts IS NULL AS stamped
FROM flight_legs

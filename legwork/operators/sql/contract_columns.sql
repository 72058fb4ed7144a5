SELECT * EXCLUDE (ingest_date) FROM flight_legs

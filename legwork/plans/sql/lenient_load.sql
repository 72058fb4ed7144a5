WITH flight_legs AS {{typed_feed}}
SELECT * EXCLUDE (remarks) FROM {{stored_run}}

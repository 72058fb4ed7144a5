SELECT origin, dest, route, 'on_time' AS delay_bucket, year, month, day FROM {{stored_run}}

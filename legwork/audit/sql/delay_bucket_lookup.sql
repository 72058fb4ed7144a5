SELECT coalesce(arr_delay_minutes, -999) AS arr_delay_minutes, delay_bucket, count(*) AS row_count
FROM {{curated_legs}} GROUP BY ALL

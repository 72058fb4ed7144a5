SELECT *, arr_delay_minutes > 15 AS late
FROM {{curated_legs}} WHERE NOT cancelled AND NOT diverted AND arr_delay_minutes IS NOT NULL

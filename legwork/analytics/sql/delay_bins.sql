WITH pairs AS (
    SELECT CASE WHEN dep_delay_minutes <= 0 THEN 'on_time' WHEN dep_delay_minutes <= 15 THEN '0-15'
                WHEN dep_delay_minutes <= 60 THEN '16-60' ELSE '60+' END AS dep_bin,
        delay_bucket, count(*) AS row_count,
        count(dep_delay_minutes::BIGINT + arr_delay_minutes) AS measured_rows
    FROM {{curated_legs}} GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY dep_bin) AS share FROM pairs

SELECT kind, value, count(*) AS row_count
FROM (
    SELECT origin, route, make_date(year, month, day)::TEXT AS run_date,
        format('year={}/month={}/day={}/origin={}', year, month, day, origin) AS "partition"
    FROM {{curated_legs}}
) UNPIVOT (value FOR kind IN (origin, route, run_date, "partition"))
GROUP BY ALL

SELECT origin, isodow(scheduled_dep)::INT AS weekday, hour(scheduled_dep)::INT AS dep_hour,
    count(*) AS departures, avg(dep_delay_minutes) AS mean_delay,
    stddev_samp(dep_delay_minutes) AS stddev_delay, avg((dep_delay_minutes > 15)::INT) AS late_rate
FROM {{cleaned_legs}}
WHERE NOT cancelled AND scheduled_dep IS NOT NULL AND dep_delay_minutes IS NOT NULL GROUP BY ALL

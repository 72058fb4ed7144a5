WITH used AS (
    SELECT *,
        taxi_out_minutes - quantile_disc(taxi_out_minutes, 0.5) OVER route AS taxi_out,
        air_time_minutes - quantile_disc(air_time_minutes, 0.5) OVER route AS air,
        taxi_in_minutes - quantile_disc(taxi_in_minutes, 0.5) OVER route AS taxi_in
    FROM {{standardized_legs}}
    WHERE COLUMNS('^(origin|dest|..._delay_minutes)$') IS NOT NULL
        AND COLUMNS('^(taxi_out|air_time|taxi_in)_minutes$') BETWEEN 0 AND 1440
        AND NOT cancelled AND NOT diverted
    WINDOW route AS (PARTITION BY origin, dest)
)
SELECT airline_code, origin, count(*) AS late_legs, sum(arr_delay_minutes)::BIGINT AS late_minutes,
    sum(dep_delay_minutes)::BIGINT AS gate_minutes, sum(taxi_out)::BIGINT AS taxi_out_excess,
    sum(air)::BIGINT AS air_excess, sum(taxi_in)::BIGINT AS taxi_in_excess,
    late_minutes - gate_minutes - taxi_out_excess - air_excess - taxi_in_excess AS schedule_minutes
FROM used WHERE arr_delay_minutes > 15 GROUP BY airline_code, origin

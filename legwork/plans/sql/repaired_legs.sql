-- Legs with trimmed, upper-case codes, and with the delays that their times give.
SELECT * REPLACE (
    if(regexp_full_match(origin, '(?i) *(|na|n/a|null|none|nan) *'),
        origin, upper(trim(origin, ' '))) AS origin,
    if(regexp_full_match(dest, '(?i) *(|na|n/a|null|none|nan) *'),
        dest, upper(trim(dest, ' '))) AS dest,
    if(regexp_full_match(airline_code, '(?i) *(|na|n/a|null|none|nan) *'),
        airline_code, upper(trim(airline_code, ' '))) AS airline_code,
    if(regexp_full_match(cancellation_code, '(?i) *(|na|n/a|null|none|nan) *'),
        cancellation_code, upper(trim(cancellation_code, ' '))) AS cancellation_code,
    coalesce(round(epoch(dep_time - scheduled_dep) / 60), dep_delay_minutes)::INT
        AS dep_delay_minutes,
    coalesce(round(epoch(arr_time - scheduled_arr) / 60), arr_delay_minutes)::INT
        AS arr_delay_minutes
)
FROM flight_legs

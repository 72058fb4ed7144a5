WITH old AS (
    FROM {{ranked_versions}}
    WHERE ingest_date IN (SELECT ingest_date FROM resent_legs)
    QUALIFY version_rank = max(version_rank) OVER (PARTITION BY ingest_date, leg_key)
), new AS (
    WITH flight_legs AS (FROM resent_legs)
    FROM {{ranked_versions}}
    QUALIFY version_rank = max(version_rank) OVER (PARTITION BY ingest_date, leg_key)
), compared AS (
    SELECT coalesce(old.ingest_date, new.ingest_date) AS ingest_date,
        coalesce(old.flight_date, new.flight_date) AS flight_date,
        coalesce(old.origin, new.origin) AS origin,
        coalesce(old.dest, new.dest) AS dest,
        coalesce(old.airline_code, new.airline_code) AS airline_code,
        coalesce(old.flight_number, new.flight_number) AS flight_number,
        coalesce(old.scheduled_dep, new.scheduled_dep) AS scheduled_dep,
        CASE WHEN old.version_rank IS NULL THEN 'added'
             WHEN new.version_rank IS NULL THEN 'removed'
             ELSE 'changed' END AS change,
        concat_ws(',',
            if(old.airline_name IS DISTINCT FROM new.airline_name, 'airline_name', NULL),
            if(old.tail_number IS DISTINCT FROM new.tail_number, 'tail_number', NULL),
            if(old.origin_city IS DISTINCT FROM new.origin_city, 'origin_city', NULL),
            if(old.dest_city IS DISTINCT FROM new.dest_city, 'dest_city', NULL),
            if(old.dep_time IS DISTINCT FROM new.dep_time, 'dep_time', NULL),
            if(old.dep_delay_minutes IS DISTINCT FROM new.dep_delay_minutes, 'dep_delay_minutes',
            NULL),
            if(old.scheduled_arr IS DISTINCT FROM new.scheduled_arr, 'scheduled_arr', NULL),
            if(old.arr_time IS DISTINCT FROM new.arr_time, 'arr_time', NULL),
            if(old.arr_delay_minutes IS DISTINCT FROM new.arr_delay_minutes, 'arr_delay_minutes',
            NULL),
            if(old.cancelled IS DISTINCT FROM new.cancelled, 'cancelled', NULL),
            if(old.cancellation_code IS DISTINCT FROM new.cancellation_code, 'cancellation_code',
            NULL),
            if(old.diverted IS DISTINCT FROM new.diverted, 'diverted', NULL),
            if(old.wheels_off IS DISTINCT FROM new.wheels_off, 'wheels_off', NULL),
            if(old.wheels_on IS DISTINCT FROM new.wheels_on, 'wheels_on', NULL),
            if(old.taxi_out_minutes IS DISTINCT FROM new.taxi_out_minutes, 'taxi_out_minutes',
            NULL),
            if(old.taxi_in_minutes IS DISTINCT FROM new.taxi_in_minutes, 'taxi_in_minutes', NULL),
            if(old.air_time_minutes IS DISTINCT FROM new.air_time_minutes, 'air_time_minutes',
            NULL),
            if(old.distance_miles IS DISTINCT FROM new.distance_miles, 'distance_miles', NULL),
            if(old.equipment IS DISTINCT FROM new.equipment, 'equipment', NULL),
            if(old.data_source IS DISTINCT FROM new.data_source, 'data_source', NULL)
        ) AS differing
    FROM old FULL JOIN new
        ON old.ingest_date = new.ingest_date AND old.leg_key IS NOT DISTINCT FROM new.leg_key
)
SELECT * EXCLUDE (differing), CASE WHEN change = 'changed' THEN differing END AS changed_columns
FROM compared
WHERE change <> 'changed' OR differing <> ''

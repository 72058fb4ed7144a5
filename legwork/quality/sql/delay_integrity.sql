WITH sides AS (
    SELECT *, 'dep' AS side, dep_delay_minutes AS reported_minutes,
        dep_time - scheduled_dep AS late_by
    FROM flight_legs
    UNION ALL
    SELECT *, 'arr', arr_delay_minutes, arr_time - scheduled_arr FROM flight_legs
)
SELECT ingest_date, flight_date, origin, dest, airline_code, flight_number, scheduled_dep,
    side, reported_minutes, round(epoch(late_by) / 60)::BIGINT AS expected_minutes
FROM sides
WHERE late_by IS NOT NULL AND reported_minutes IS DISTINCT FROM expected_minutes

WITH months AS (
    SELECT date_trunc('month', flight_date)::DATE AS month_start, airline_code, count(*) AS legs,
        count(*) FILTER (cancelled) AS cancelled_legs, count(*) FILTER (diverted) AS diverted_legs,
        count(delay) AS completed_legs,
        count(*) FILTER (delay > 15) / nullif(count(delay), 0) AS late_rate,
        avg(delay) AS mean_arr_delay
    FROM (
        SELECT *, if(NOT cancelled AND NOT diverted, arr_delay_minutes, NULL) AS delay
        FROM {{cleaned_legs}}
    )
    WHERE flight_date IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN late_rate IS NOT NULL THEN (
    SELECT 1 + count(*)::INT FROM months other
    WHERE other.month_start = months.month_start AND other.late_rate < months.late_rate
) END AS place
FROM months

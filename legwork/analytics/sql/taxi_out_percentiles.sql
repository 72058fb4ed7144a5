SELECT origin, len(sorted) AS legs, sorted[(50 * legs + 99) // 100] AS p50,
    sorted[(90 * legs + 99) // 100] AS p90, sorted[(99 * legs + 99) // 100] AS p99,
    sorted[-1] AS longest
FROM (
    SELECT origin, list_sort(list(taxi_out_minutes)) AS sorted
    FROM {{cleaned_legs}} WHERE taxi_out_minutes >= 0 GROUP BY ALL
)

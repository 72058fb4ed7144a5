-- Each aircraft's distinct flown legs, numbered in order.
SELECT tail_number, scheduled_dep, origin, dest,
    max(COLUMNS('^scheduled_arr$|_time$|_delay_minutes$')),
    row_number() OVER (PARTITION BY tail_number ORDER BY scheduled_dep, origin, dest) AS turn
FROM {{cleaned_legs}}
WHERE NOT cancelled AND tail_number IS NOT NULL AND scheduled_dep IS NOT NULL AND dest IS NOT NULL
GROUP BY tail_number, scheduled_dep, origin, dest

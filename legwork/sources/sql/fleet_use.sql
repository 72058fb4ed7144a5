SELECT equipment, count(*) AS legs, count(DISTINCT tail_number) AS aircraft,
    sum(distance_miles)::BIGINT AS miles
FROM {{cleaned_legs}} WHERE NOT cancelled GROUP BY ALL

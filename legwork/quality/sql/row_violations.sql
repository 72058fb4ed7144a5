SELECT ingest_date, flight_date, origin, dest, airline_code, flight_number, scheduled_dep,
    array_to_string([rule FOR rule IN rule_names IF rule IN rules_broken], ',') AS broken
FROM {{checked_legs}}, {{rule_names}}
WHERE len(rules_broken) > 0

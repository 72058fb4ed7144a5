WITH rerun AS {{curated_resends}},
stored AS (FROM rerun UNION ALL FROM {{curated_legs}}
    ANTI JOIN rerun USING (year, month, day, origin))
FROM {{control_totals}}

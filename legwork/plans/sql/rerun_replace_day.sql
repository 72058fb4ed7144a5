WITH first_run AS {{curated_legs}}, rerun AS {{curated_resends}}
SELECT year, month, day, origin,
    count(*) FILTER (point = 'before') AS rows_before,
    count(*) FILTER (point = 'after') AS rows_after
FROM (
    SELECT *, 'before' AS point FROM first_run
    UNION ALL SELECT *, 'after' FROM rerun
    UNION ALL SELECT *, 'after' FROM first_run ANTI JOIN rerun USING (year, month, day)
) GROUP BY ALL

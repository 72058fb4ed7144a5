SELECT make_date(year, month, day) AS run_date, sum(rows_after)::BIGINT AS transformed_rows,
    sum(row_count)::BIGINT AS stored_rows,
    coalesce(string_agg(origin, ',' ORDER BY origin) FILTER (rows_after = 0), '') AS stale_origins,
    transformed_rows = stored_rows AS balanced
FROM {{rerun_overwrite}} JOIN {{rerun_replace_day}} USING (year, month, day, origin)
GROUP BY run_date

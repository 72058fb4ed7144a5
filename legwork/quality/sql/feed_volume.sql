WITH legs AS {{cleaned_legs}},
calendar AS (
    SELECT data_source, unnest(
        generate_series(min(ingest_date), (SELECT max(ingest_date) FROM legs), INTERVAL 1 DAY)
    )::DATE AS ingest_date
    FROM legs GROUP BY data_source
), days AS (
    SELECT *, (
        SELECT count(*) FROM legs
        WHERE data_source IS NOT DISTINCT FROM calendar.data_source
            AND ingest_date = calendar.ingest_date
    ) AS row_count
    FROM calendar
), compared AS (
    SELECT *, (
        SELECT if(count(*) >= 3, median(row_count), NULL) FROM days past
        WHERE data_source IS NOT DISTINCT FROM days.data_source
            AND days.ingest_date - ingest_date BETWEEN 1 AND 7
    ) AS usual_rows
    FROM days
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing'
               WHEN row_count < usual_rows / 2 THEN 'low'
               WHEN row_count > usual_rows * 2 THEN 'high'
               ELSE 'ok' END AS status
FROM compared

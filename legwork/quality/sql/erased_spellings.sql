SELECT column_name, value AS spelling, count(*) AS row_count
FROM {{feed_values}}
WHERE lower(trim(value, ' ')) IN ('', 'na', 'n/a', 'null', 'none', 'nan')
GROUP BY ALL

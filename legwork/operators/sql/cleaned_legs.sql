SELECT * REPLACE (coalesce(origin, 'UNK') AS origin) FROM {{standardized_legs}}

SELECT column_name, declared_type, count(*) FILTER (value <> '') AS checked,
    count(*) FILTER (value <> '' AND NOT CASE declared_type
        WHEN 'string' THEN true
        WHEN 'boolean' THEN lower(value) IN ('true', 'false')
        WHEN 'integer' THEN value SIMILAR TO '[+-]?\d+' AND try_cast(value AS INT) IS NOT NULL
        ELSE value[:10] SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(value[:10] AS DATE) IS NOT NULL
            AND if(declared_type = 'date', value[11:] = '', value[11:] SIMILAR TO
                '[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?') END
    ) AS failed
FROM {{feed_values}} GROUP BY ALL

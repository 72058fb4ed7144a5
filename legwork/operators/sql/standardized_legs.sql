-- Trimmed text without null tokens, and upper-case codes.
SELECT * REPLACE (
    nullif(upper(regexp_replace(trim(airline_code, ' '), '(?i)^(na|n/a|null|none|nan)$', '')), '')
        AS airline_code,
    nullif(regexp_replace(trim(airline_name, ' '), '(?i)^(na|n/a|null|none|nan)$', ''), '')
        AS airline_name,
    nullif(regexp_replace(trim(flight_number, ' '), '(?i)^(na|n/a|null|none|nan)$', ''), '')
        AS flight_number,
    nullif(regexp_replace(trim(tail_number, ' '), '(?i)^(na|n/a|null|none|nan)$', ''), '')
        AS tail_number,
    nullif(upper(regexp_replace(trim(origin, ' '), '(?i)^(na|n/a|null|none|nan)$', '')), '')
        AS origin,
    nullif(regexp_replace(trim(origin_city, ' '), '(?i)^(na|n/a|null|none|nan)$', ''), '')
        AS origin_city,
    nullif(upper(regexp_replace(trim(dest, ' '), '(?i)^(na|n/a|null|none|nan)$', '')), '')
        AS dest,
    nullif(regexp_replace(trim(dest_city, ' '), '(?i)^(na|n/a|null|none|nan)$', ''), '')
        AS dest_city,
    nullif(regexp_replace(trim(cancellation_code, ' '), '(?i)^(na|n/a|null|none|nan)$', ''), '')
        AS cancellation_code,
    nullif(regexp_replace(trim(equipment, ' '), '(?i)^(na|n/a|null|none|nan)$', ''), '')
        AS equipment,
    nullif(regexp_replace(trim(data_source, ' '), '(?i)^(na|n/a|null|none|nan)$', ''), '')
        AS data_source
)
FROM flight_legs

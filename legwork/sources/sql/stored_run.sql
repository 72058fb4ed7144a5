SELECT * REPLACE (2026 AS year, 3 AS month, 17 AS day) FROM {{curated_legs}}

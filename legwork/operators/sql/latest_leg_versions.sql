SELECT * EXCLUDE (ingest_date, version_rank, leg_key), count(*) OVER leg AS versions
FROM {{ranked_versions}}
WINDOW leg AS (PARTITION BY leg_key)
QUALIFY version_rank = max(version_rank) OVER leg

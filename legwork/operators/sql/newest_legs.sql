FROM {{contract_columns}} ORDER BY ingest_ts DESC NULLS LAST, COLUMNS(*) NULLS FIRST LIMIT 10

WITH typed AS (
    FROM (SELECT record_id, COLUMNS(* EXCLUDE (record_id))::TEXT FROM {{typed_feed}})
    UNPIVOT (typed FOR column_name IN (COLUMNS(* EXCLUDE (record_id))))
), spellings AS (
    SELECT column_name, trim(value, ' ') AS text, CASE
        WHEN value IS NULL THEN 'absent'
        WHEN lower(trim(value, ' ')) IN ('', 'na', 'n/a', 'null', 'none', 'nan') THEN 'erased'
        WHEN typed IS NULL THEN 'unreadable'
        ELSE 'kept' END AS outcome, count(*) AS n
    FROM {{feed_values}} LEFT JOIN typed USING (record_id, column_name) GROUP BY ALL
)
SELECT column_name,
    sum(if(outcome = 'absent', n, 0))::BIGINT AS absent,
    sum(if(outcome = 'erased', n, 0))::BIGINT AS erased,
    sum(if(outcome = 'unreadable', n, 0))::BIGINT AS unreadable,
    sum(if(outcome = 'kept', n, 0))::BIGINT AS kept,
    first(text ORDER BY n DESC, text) FILTER (outcome = 'unreadable') AS top_unreadable
FROM spellings GROUP BY ALL

WITH files AS (
    SELECT *, 'raw/legs/ingest_date=' || ingest_date || '/' || file_path AS object_key, (
        SELECT coalesce(sum(strlen(line_text) + 1), 0)::BIGINT
        FROM drop_lines WHERE file_id = drop_files.file_id
    ) AS size_bytes
    FROM drop_files
), blocked AS (
    SELECT ingest_date FROM {{header_check}} JOIN drop_files USING (file_id) WHERE NOT ok
)
SELECT file_id, object_key, files.size_bytes, CASE
    WHEN file_path NOT LIKE '%.csv' THEN 'ignore'
    WHEN ingest_date IN (FROM blocked) THEN 'blocked'
    WHEN held.size_bytes IS NULL THEN 'upload'
    WHEN held.size_bytes <> files.size_bytes OR files.modified_at > held.modified_at THEN 'replace'
    ELSE 'keep' END AS action
FROM files LEFT JOIN store_objects held USING (object_key)

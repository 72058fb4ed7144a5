WITH partitions AS (
    SELECT object_date, string_split(object_key, '/')[6] AS origin_folder, count(*) AS files,
        sum(size_bytes) AS bytes, greatest(1, ceil(bytes / 134217728)) AS wanted
    FROM {{dated_objects}}
    WHERE zone = 'processed' AND object_key SIMILAR TO '([^/]*/){5}origin=[^/]*/.*\.parquet'
    GROUP BY 1, 2
)
SELECT object_date AS run_date, count(*) AS partition_count, sum(files)::BIGINT AS files_now,
    sum(wanted)::BIGINT AS files_wanted, sum(bytes)::BIGINT AS bytes_to_rewrite
FROM partitions WHERE files > wanted GROUP BY ALL

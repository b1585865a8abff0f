WITH contents AS (
    SELECT file_id AS id, count(*) AS row_count, list(fields ORDER BY fields) AS content
    FROM (
        SELECT file_id, ['routy', *COLUMNS(* EXCLUDE (file_id))] AS fields FROM raw_routy
        UNION ALL SELECT file_id, ['manual', *COLUMNS(* EXCLUDE (file_id))] FROM raw_manual
        UNION ALL SELECT file_id, ['scrapers', *COLUMNS(* EXCLUDE (file_id))] FROM raw_scrapers
        UNION ALL SELECT file_id, ['voluum', *COLUMNS(* EXCLUDE (file_id))] FROM raw_voluum
    )
    GROUP BY file_id, fields[1]
),
entries AS (
    SELECT *, id IN (SELECT id FROM current_file_versions) AS is_current
    FROM contents
    JOIN file_load_log USING (id)
)
SELECT id, dataset, file_name, row_count,
    first(id) OVER twins AS original_id, first(file_name) OVER twins AS original_name,
    is_current AND count(*) FILTER (is_current) OVER twins > 1 AS counts_again
FROM entries
WINDOW twins AS (PARTITION BY content ORDER BY id)
QUALIFY id > original_id

SELECT date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS row_count,
    count(DISTINCT file_id) AS loads,
    count(*) FILTER (file_id IN (SELECT id FROM current_file_versions)) AS current_rows,
    min(file_id) AS first_file_id, max(file_id) AS last_file_id
FROM raw_routy
LEFT JOIN file_load_log ON id = file_id
GROUP BY load_month

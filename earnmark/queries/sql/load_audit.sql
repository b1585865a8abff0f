SELECT id, dataset, file_name, (row_number() OVER versions)::INTEGER AS version,
    lead(id) OVER versions IS NULL AS is_current,
    coalesce(row_count, 0) AS stored_rows,
    stored_rows - lag(coalesce(row_count, 0)) OVER versions AS row_change
FROM file_load_log
LEFT JOIN rows_per_load USING (id)
WINDOW versions AS (PARTITION BY dataset, file_name ORDER BY id)

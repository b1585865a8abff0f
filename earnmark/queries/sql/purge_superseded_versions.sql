SELECT id, dataset, file_name, coalesce(row_count, 0) AS rows_deleted,
    max(id) OVER (PARTITION BY dataset, file_name) AS current_id
FROM file_load_log
LEFT JOIN rows_per_load USING (id)
QUALIFY id != current_id AND loaded_at < TIMESTAMP '2024-03-01'

SELECT id, dataset, file_name, loaded_at,
    lead(loaded_at) OVER (PARTITION BY dataset, file_name ORDER BY loaded_at, id) AS overwritten_at
FROM file_load_log

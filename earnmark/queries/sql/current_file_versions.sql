SELECT id, dataset, file_name, loaded_at
FROM file_load_log
QUALIFY id = max(id) OVER (PARTITION BY dataset, file_name)

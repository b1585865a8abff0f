SELECT dataset, file_name, max(id) AS id, arg_max(loaded_at, id) AS loaded_at,
    list(id ORDER BY id DESC)[2] AS previous_id, count(*) AS versions,
    min(loaded_at) AS first_loaded_at
FROM file_load_log
GROUP BY dataset, file_name

-- The rows of load_landing_files without file_id, which a load is free to choose.
WITH earlier AS (SELECT dataset, file_name, max(id) AS id FROM file_load_log GROUP BY ALL)
SELECT dataset, file_name, if(is_sound, 'loaded', 'refused') AS status,
    if(is_sound, records, NULL) AS rows_loaded, if(is_sound, id, NULL) AS replaces_id
FROM picked_files
LEFT JOIN earlier USING (dataset, file_name)

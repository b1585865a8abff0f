SELECT id, dataset, file_name, loaded_at FROM file_load_log
UNION ALL
SELECT file_id, dataset, file_name, current_localtimestamp() FROM picked_files WHERE is_sound

SELECT stored.*, files.loaded_at
FROM raw_voluum_mapper AS stored
JOIN current_file_versions AS files ON files.id = stored.file_id

SELECT stored.*, files.loaded_at
FROM raw_central_mapping AS stored
JOIN current_file_versions AS files ON files.id = stored.file_id

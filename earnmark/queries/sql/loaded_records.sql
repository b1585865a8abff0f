SELECT dataset, file_name, file_id, fields
FROM landing_records
JOIN picked_files USING (path)
WHERE is_sound

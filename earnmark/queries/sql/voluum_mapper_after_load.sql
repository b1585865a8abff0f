SELECT * FROM raw_voluum_mapper
WHERE 'voluum_mapper' NOT IN (
    SELECT dataset FROM picked_files WHERE is_sound AND action = 'replace'
)
UNION ALL
SELECT fields[1], fields[2], file_id
FROM loaded_records
WHERE dataset = 'voluum_mapper'

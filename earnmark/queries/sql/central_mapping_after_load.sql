SELECT * FROM raw_central_mapping
WHERE 'central_mapping' NOT IN (
    SELECT dataset FROM picked_files WHERE is_sound AND action = 'replace'
)
UNION ALL
SELECT fields[1], fields[2], fields[3], file_id
FROM loaded_records
WHERE dataset = 'central_mapping'

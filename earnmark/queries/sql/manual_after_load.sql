SELECT * FROM raw_manual
WHERE 'manual' NOT IN (
    SELECT dataset FROM picked_files WHERE is_sound AND action = 'replace'
)
UNION ALL
SELECT fields[1], fields[2], fields[3], fields[4], fields[5], fields[6], file_id
FROM loaded_records
WHERE dataset = 'manual'

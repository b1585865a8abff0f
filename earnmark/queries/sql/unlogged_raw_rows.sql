SELECT dataset, file_id, count(*) AS stored_rows
FROM (
    SELECT 'routy' AS dataset, file_id FROM raw_routy
    UNION ALL SELECT 'manual', file_id FROM raw_manual
    UNION ALL SELECT 'scrapers', file_id FROM raw_scrapers
    UNION ALL SELECT 'voluum', file_id FROM raw_voluum
    UNION ALL SELECT 'central_mapping', file_id FROM raw_central_mapping
    UNION ALL SELECT 'deals', file_id FROM raw_deals
    UNION ALL SELECT 'voluum_mapper', file_id FROM raw_voluum_mapper
)
WHERE file_id NOT IN (SELECT id FROM file_load_log)
GROUP BY ALL

SELECT file_id AS id, count(*) AS row_count
FROM (
    SELECT file_id FROM raw_routy
    UNION ALL SELECT file_id FROM raw_manual
    UNION ALL SELECT file_id FROM raw_scrapers
    UNION ALL SELECT file_id FROM raw_voluum
)
GROUP BY file_id

WITH names AS (
    SELECT unnest([
        'routy', 'manual', 'scrapers', 'voluum', 'central_mapping', 'deals', 'voluum_mapper'
    ]) AS dataset
),
paths AS (SELECT path, string_split(path, '/') AS parts FROM landing_files),
picked AS (
    SELECT path, 'append' AS action, dataset, parts[2] AS file_name
    FROM paths
    JOIN names ON parts[1] = dataset
    WHERE len(parts) = 2 AND ends_with(path, '.csv') AND NOT starts_with(parts[2], '.')
    UNION ALL
    SELECT path, 'replace', dataset, path
    FROM paths
    JOIN names ON path = dataset || '.csv'
    WHERE dataset NOT IN (SELECT parts[1] FROM paths WHERE len(parts) > 1)
),
logged AS (SELECT DISTINCT dataset, file_name, true AS is_logged FROM file_load_log)
SELECT path, coalesce(action, 'ignore') AS action, dataset, file_name,
    if(dataset IS NULL, NULL, is_logged IS NOT NULL) AS is_correction
FROM paths
LEFT JOIN picked USING (path)
LEFT JOIN logged USING (dataset, file_name)

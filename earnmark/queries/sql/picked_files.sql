-- The files that a load picks, whether each is well-formed, and an id that nothing else has.
WITH shapes AS (
    SELECT path, count(*) AS records, list(DISTINCT len(fields)) AS widths
    FROM landing_records
    GROUP BY path
)
SELECT path, action, dataset, file_name, coalesce(records, 0) AS records,
    len(string_split(content, '"')) % 2 = 1 AND (widths IS NULL OR widths = [
        CASE dataset
            WHEN 'routy' THEN 8 WHEN 'manual' THEN 6 WHEN 'scrapers' THEN 6
            WHEN 'voluum_mapper' THEN 2 ELSE 3
        END
    ]) AS is_sound,
    9000000000000000000 + row_number() OVER (ORDER BY path) AS file_id
FROM discover_landing_files
JOIN landing_files USING (path)
LEFT JOIN shapes USING (path)
WHERE action != 'ignore'

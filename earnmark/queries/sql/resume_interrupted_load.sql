WITH file_load_log AS (SELECT * FROM log_after_load),
raw_routy AS (SELECT * FROM routy_after_load),
files AS ({current_file_versions}),
contents AS ({checked_routy})
SELECT files.file_name, files.id IN (SELECT file_id FROM picked_files) AS is_new,
    count(file_id) AS current_rows, count(*) FILTER (is_clean) AS clean_rows,
    (sum(try_cast(raw_earnings AS INTEGER)) FILTER (is_clean))::BIGINT AS raw_earnings
FROM files
LEFT JOIN contents ON file_id = files.id
WHERE files.dataset = 'routy'
GROUP BY files.id, files.file_name

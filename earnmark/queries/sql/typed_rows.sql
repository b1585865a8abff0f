-- The current rows of the feed in scope as "feed", with the day of each and whether it is clean.
-- "numbers" lists a row's integer texts.
WITH dated AS (
    SELECT feed.*, files.file_name, files.loaded_at,
        regexp_extract(
            coalesce(feed.date, replace(files.file_name, '.csv', '')),
            '(?s)^ *([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})(?:[ T].*)?$', ['y', 'm', 'd']
        ) AS parts
    FROM feed
    JOIN current_file_versions AS files ON files.id = feed.file_id
)
SELECT * EXCLUDE (parts),
    try_cast(nullif(parts.y, '0000') || '-' || parts.m || '-' || parts.d AS DATE) AS typed_date,
    [
        n IS NOT NULL AND NOT (
            regexp_full_match(n, ' *[+-]?[0-9]+ *') AND try_cast(n AS INTEGER) IS NOT NULL
        ) FOR n IN numbers
    ] AS bad_numbers,
    typed_date IS NOT NULL AND NOT list_contains(bad_numbers, true) AS is_clean
FROM dated

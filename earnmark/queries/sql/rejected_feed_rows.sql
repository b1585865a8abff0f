WITH cells AS (
    SELECT dataset, file_id, file_name,
        unnest(['date'] || number_names) AS column_name,
        unnest([date] || numbers) AS bad_value,
        unnest([typed_date IS NULL] || bad_numbers) AS is_bad
    FROM checked_feeds
)
SELECT * EXCLUDE (is_bad) FROM cells WHERE is_bad

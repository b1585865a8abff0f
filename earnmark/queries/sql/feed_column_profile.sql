WITH cells AS (
    SELECT 'routy' AS dataset, file_id, column_name, cell
    FROM raw_routy UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_id))))
    UNION ALL
    SELECT 'manual' AS dataset, file_id, column_name, cell
    FROM raw_manual UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_id))))
    UNION ALL
    SELECT 'scrapers' AS dataset, file_id, column_name, cell
    FROM raw_scrapers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_id))))
    UNION ALL
    SELECT 'voluum' AS dataset, file_id, column_name, cell
    FROM raw_voluum UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_id))))
),
-- Every value is tried both as a date and as a number.
feed AS (SELECT *, coalesce(cell, '') AS date, [cell] AS numbers FROM cells),
tried AS ({typed_rows}),
expected AS (
    SELECT 'routy' AS dataset, column_name FROM (DESCRIBE raw_routy)
    UNION ALL
    SELECT 'manual' AS dataset, column_name FROM (DESCRIBE raw_manual)
    UNION ALL
    SELECT 'scrapers' AS dataset, column_name FROM (DESCRIBE raw_scrapers)
    UNION ALL
    SELECT 'voluum' AS dataset, column_name FROM (DESCRIBE raw_voluum)
),
kinds AS (
    SELECT *,
        column_name IN ('raw_earnings', 'total_earnings', 'visits', 'signups', 'clicks')
            AS is_number
    FROM expected
    WHERE column_name != 'file_id'
)
SELECT dataset, column_name, count(file_id) AS total_rows,
    count(file_id) - count(cell) AS null_rows, count(DISTINCT cell) AS distinct_values,
    max(length(cell))::INTEGER AS max_length,
    CASE
        WHEN is_number THEN count(cell) FILTER (bad_numbers[1])
        WHEN column_name = 'date' THEN count(cell) FILTER (typed_date IS NULL)
    END AS bad_rows,
    min(try_cast(cell AS INTEGER)) FILTER (is_number AND NOT bad_numbers[1]) AS min_value,
    max(try_cast(cell AS INTEGER)) FILTER (is_number AND NOT bad_numbers[1]) AS max_value
FROM kinds
LEFT JOIN tried USING (dataset, column_name)
GROUP BY dataset, column_name, is_number

WITH landing_files AS (SELECT * FROM feed_files)
SELECT dataset, date, count(*) AS clean_rows,
    count(*) FILTER (file_id NOT IN (SELECT id FROM file_load_log)) AS new_rows,
    sum(coalesce(raw_earnings, total_earnings, clicks, 0))::BIGINT AS amount
FROM ({clean_rows_after_load})
GROUP BY dataset, date

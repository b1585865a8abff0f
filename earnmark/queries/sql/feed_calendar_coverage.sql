WITH expected AS (
    SELECT unnest(['routy', 'manual', 'scrapers', 'voluum']) AS dataset, date FROM calendar_days
)
SELECT dataset, date, count(file_id) AS clean_rows, count(DISTINCT file_id) AS files,
    count(DISTINCT if(dataset = 'voluum', voluum_brand, marketing_source)) AS names,
    clean_rows - lag(count(file_id), 7) OVER (PARTITION BY dataset ORDER BY date) AS week_change
FROM expected
LEFT JOIN clean_feed_rows USING (dataset, date)
GROUP BY dataset, date

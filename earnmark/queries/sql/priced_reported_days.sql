WITH days AS (SELECT * FROM merged_daily_per_source)
SELECT * FROM ({priced_days})

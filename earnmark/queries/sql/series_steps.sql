SELECT *, lag(date) OVER series AS previous_date, lag(total_earnings) OVER series AS previous_total
FROM series_totals
WHERE date IN (SELECT date FROM calendar_days)
WINDOW series AS (PARTITION BY marketing_source, operator ORDER BY date)

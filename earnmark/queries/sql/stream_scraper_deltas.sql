SELECT *, lag(date) OVER series AS previous_date,
    greatest(total_earnings::BIGINT - lag(total_earnings) OVER series, 0) AS raw_earnings
FROM series_totals
WINDOW series AS (PARTITION BY marketing_source, operator ORDER BY date)

WITH pauses AS (
    SELECT dataset, marketing_source, date,
        date - lag(date) OVER (PARTITION BY dataset, marketing_source ORDER BY date) AS pause
    FROM earnings_rows
    WHERE marketing_source IS NOT NULL AND date IN (SELECT date FROM calendar_days)
)
SELECT dataset, marketing_source, count(DISTINCT date) AS active_days, max(date) AS last_date,
    max(pause)::INTEGER AS longest_pause,
    ((SELECT max(date) FROM calendar_days) - max(date))::INTEGER AS silent_days
FROM pauses
GROUP BY dataset, marketing_source
HAVING active_days >= 14 AND silent_days > 7 AND silent_days > 2 * longest_pause

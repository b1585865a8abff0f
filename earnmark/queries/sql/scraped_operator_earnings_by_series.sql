WITH peaks AS (
    SELECT marketing_source, operator, date_trunc('month', date)::DATE AS month,
        max(total_earnings)::BIGINT AS peak
    FROM clean_scraper_feed
    WHERE total_earnings IS NOT NULL
    GROUP BY ALL
),
gains AS (
    SELECT *, peak - lag(peak, 1, 0) OVER series AS gain
    FROM peaks
    WINDOW series AS (PARTITION BY marketing_source, operator ORDER BY month)
)
SELECT month, coalesce(standard_name, operator) AS operator, sum(gain)::BIGINT AS earnings,
    count(*) AS series, count(*) FILTER (gain < 0) AS falling_series
FROM gains
LEFT JOIN standard_names USING (operator)
GROUP BY ALL

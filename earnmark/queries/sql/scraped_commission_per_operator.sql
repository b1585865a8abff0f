WITH peaks AS (
    SELECT date_trunc('month', date)::DATE AS month, coalesce(std_operator, operator) AS operator,
        max(total_earnings)::BIGINT AS peak
    FROM clean_scraper_feed
    LEFT JOIN operator_mapping ON variants = operator
    GROUP BY ALL
)
SELECT month, operator, peak - coalesce(lag(peak) OVER history, 0) AS commission
FROM peaks
WINDOW history AS (PARTITION BY operator ORDER BY month)

WITH missing AS (
    SELECT *, unnest(range(1, date - previous_date)) AS p FROM series_steps
),
filled AS (
    SELECT marketing_source, operator, date, total_earnings, false AS is_filled FROM series_steps
    UNION ALL
    SELECT marketing_source, operator, previous_date + p::INTEGER,
        (
            (previous_total * (date - previous_date - p) + total_earnings * p)
            // (date - previous_date)
        )::INTEGER,
        true
    FROM missing
)
SELECT *, total_earnings::BIGINT - lag(total_earnings) OVER series AS daily_earnings
FROM filled
WINDOW series AS (PARTITION BY marketing_source, operator ORDER BY date)

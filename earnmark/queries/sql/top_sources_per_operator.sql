WITH earning AS (
    SELECT date_trunc('month', date)::DATE AS month, operator, marketing_source,
        sum(raw_earnings)::BIGINT AS amount
    FROM standardised_events
    WHERE marketing_source IS NOT NULL AND operator IS NOT NULL
    GROUP BY ALL
    HAVING amount > 0
)
SELECT month, operator,
    (row_number() OVER (rivals ORDER BY amount DESC, marketing_source))::INTEGER AS position,
    marketing_source, amount AS raw_earnings, amount / sum(amount) OVER rivals AS share
FROM earning
WINDOW rivals AS (PARTITION BY month, operator)
QUALIFY position <= 10

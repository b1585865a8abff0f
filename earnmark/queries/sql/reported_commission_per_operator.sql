SELECT date_trunc('month', date)::DATE AS month, coalesce(std_operator, operator) AS operator,
    sum(raw_earnings)::BIGINT AS commission
FROM reported_events
LEFT JOIN operator_mapping ON variants = operator
GROUP BY ALL

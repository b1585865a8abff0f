WITH amounts AS (
    SELECT date, marketing_source, total_commission AS multiplied, 0 AS plain
    FROM total_commission_per_source
    UNION ALL
    SELECT date, marketing_source, 0, total_commission FROM commission_without_click_fanout
)
SELECT date_trunc('month', date)::DATE AS month, marketing_source,
    sum(multiplied)::BIGINT AS paid, sum(plain)::BIGINT AS fair, paid - fair AS overpaid
FROM amounts
GROUP BY month, marketing_source
HAVING overpaid != 0

WITH amounts AS (
    SELECT date_trunc('month', date)::DATE AS month, true AS by_source, *
    FROM total_commission_per_source
    UNION ALL BY NAME
    SELECT false AS by_source, * FROM total_commission_per_operator
)
SELECT month,
    coalesce(sum(sol_1_commission) FILTER (by_source), 0)::BIGINT AS source_reported,
    coalesce(sum(sol_2_commission) FILTER (by_source), 0)::BIGINT AS source_scraped,
    coalesce(sum(total_commission) FILTER (by_source), 0)::BIGINT AS source_total,
    coalesce(sum(sol_1_commission) FILTER (NOT by_source), 0)::BIGINT AS operator_reported,
    coalesce(sum(sol_2_commission) FILTER (NOT by_source), 0)::BIGINT AS operator_scraped,
    coalesce(sum(total_commission) FILTER (NOT by_source), 0)::BIGINT AS operator_total,
    source_total - operator_total AS difference
FROM amounts
GROUP BY month

WITH days AS (
    SELECT date_trunc('month', date)::DATE AS month, marketing_source,
        count(DISTINCT date) AS dates,
        coalesce(sum(sol_1_commission), 0)::BIGINT AS reported_commission,
        coalesce(sum(sol_2_commission), 0)::BIGINT AS scraped_commission,
        sum(total_commission)::BIGINT AS total_commission
    FROM total_commission_per_source
    GROUP BY ALL
)
SELECT month, marketing_source, formula, dates AS days,
    reported_commission, scraped_commission, total_commission
FROM ({days_with_deal})

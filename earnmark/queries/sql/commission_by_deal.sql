SELECT date_trunc('month', date)::DATE AS month, deal, count(DISTINCT marketing_source) AS sources,
    count(*) AS source_days, coalesce(sum(raw_earnings), 0)::BIGINT AS raw_earnings,
    coalesce(sum(commission), 0)::BIGINT AS commission,
    count(*) FILTER (formula_value < 0) AS clamped_days,
    coalesce(-sum(formula_value) FILTER (formula_value < 0), 0)::BIGINT AS clamped_amount,
    count(*) FILTER (formula_value IS NULL) AS fallback_days
FROM priced_reported_days
GROUP BY ALL

SELECT stored.marketing_source, stored.formula AS old_formula, proposed.formula AS new_formula,
    count(*) AS days,
    coalesce(sum(stored.commission), 0)::BIGINT AS old_commission,
    coalesce(sum(proposed.commission), 0)::BIGINT AS new_commission,
    new_commission - old_commission AS difference
FROM priced_reported_days AS stored
JOIN days_under_new_deals AS proposed
    ON proposed.date = stored.date
    AND proposed.marketing_source IS NOT DISTINCT FROM stored.marketing_source
WHERE stored.formula IS DISTINCT FROM proposed.formula
GROUP BY stored.marketing_source, stored.formula, proposed.formula

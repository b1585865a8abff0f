SELECT today.date, today.marketing_source, today.commission,
    coalesce(sum(past.commission) FILTER (today.date - past.date < 7), 0)::BIGINT AS commission_7d,
    coalesce(sum(past.commission) FILTER (today.date - past.date < 28), 0)::BIGINT
        AS commission_28d,
    coalesce(sum(past.commission) FILTER (today.date - past.date < day(today.date)), 0)::BIGINT
        AS month_to_date,
    count(*) FILTER (today.date - past.date < 28) AS active_days_28d
FROM reported_commission_per_source AS today
JOIN reported_commission_per_source AS past
    ON past.marketing_source IS NOT DISTINCT FROM today.marketing_source
    AND past.date BETWEEN today.date - 31 AND today.date
GROUP BY today.date, today.marketing_source, today.commission

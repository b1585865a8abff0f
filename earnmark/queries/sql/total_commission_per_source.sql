SELECT date, marketing_source,
    reported.commission AS sol_1_commission, scraped.commission AS sol_2_commission,
    coalesce(sol_1_commission, 0) + coalesce(sol_2_commission, 0) AS total_commission
FROM reported_commission_per_source AS reported
FULL JOIN scraped_commission_per_source AS scraped USING (date, marketing_source)

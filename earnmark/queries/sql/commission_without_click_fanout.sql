WITH click_rows AS (SELECT * FROM click_totals),
days AS (
    SELECT 1 AS side, * FROM ({merged_days})
    UNION ALL BY NAME
    SELECT 2 AS side, date, marketing_source, raw_earnings, visits, clicks
    FROM scraper_daily_deltas
    LEFT JOIN click_totals USING (date, marketing_source)
)
SELECT date, marketing_source, click_totals.clicks,
    max(commission) FILTER (side = 1) AS sol_1_commission,
    max(commission) FILTER (side = 2) AS sol_2_commission,
    coalesce(sum(commission), 0)::BIGINT AS total_commission
FROM ({priced_days})
LEFT JOIN click_totals USING (date, marketing_source)
GROUP BY ALL

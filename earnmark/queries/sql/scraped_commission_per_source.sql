WITH days AS (
    SELECT date, marketing_source, raw_earnings, visits, NULL::BIGINT AS signups, clicks
    FROM scraper_daily_deltas
    LEFT JOIN mapped_clicks USING (date, marketing_source)
)
SELECT date, marketing_source, raw_earnings, visits, clicks, commission FROM ({priced_days})

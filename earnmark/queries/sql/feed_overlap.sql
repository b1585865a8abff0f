SELECT date, marketing_source, operator,
    count(*) FILTER (dataset = 'routy') AS routy_rows,
    count(*) FILTER (dataset = 'manual') AS manual_rows,
    count(*) FILTER (dataset = 'scrapers') AS scraper_rows,
    (sum(raw_earnings) FILTER (dataset = 'routy'))::BIGINT AS routy_earnings,
    (sum(raw_earnings) FILTER (dataset = 'manual'))::BIGINT AS manual_earnings
FROM standardised_earnings_rows
WHERE marketing_source IS NOT NULL AND operator IS NOT NULL
GROUP BY date, marketing_source, operator
HAVING count(DISTINCT dataset) > 1

SELECT marketing_source, operator, date, max(total_earnings) AS total_earnings
FROM clean_scraper_feed
WHERE marketing_source IS NOT NULL AND operator IS NOT NULL AND total_earnings IS NOT NULL
GROUP BY ALL

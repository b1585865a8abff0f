SELECT * FROM reported_events
UNION ALL BY NAME
SELECT 'scrapers' AS dataset, * FROM clean_scraper_feed

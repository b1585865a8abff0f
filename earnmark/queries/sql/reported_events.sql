SELECT 'routy' AS dataset, * FROM network_events
UNION ALL BY NAME
SELECT 'manual' AS dataset, * FROM clean_manual_feed

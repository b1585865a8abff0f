SELECT * FROM earnings_rows
UNION ALL BY NAME
SELECT 'voluum' AS dataset, * FROM clean_click_feed

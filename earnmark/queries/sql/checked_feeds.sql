SELECT 'routy' AS dataset, * FROM checked_routy
UNION ALL BY NAME
SELECT 'manual' AS dataset, * FROM checked_manual
UNION ALL BY NAME
SELECT 'scrapers' AS dataset, * FROM checked_scrapers
UNION ALL BY NAME
SELECT 'voluum' AS dataset, * FROM checked_voluum

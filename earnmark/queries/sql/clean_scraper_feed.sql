SELECT typed_date AS date, marketing_source, operator, country,
    total_earnings::INTEGER AS total_earnings, visits::INTEGER AS visits, file_id
FROM checked_scrapers
WHERE is_clean

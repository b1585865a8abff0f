SELECT typed_date AS date, marketing_source, operator, country,
    raw_earnings::INTEGER AS raw_earnings, visits::INTEGER AS visits, signups::INTEGER AS signups,
    file_id, loaded_at
FROM checked_routy
WHERE is_clean

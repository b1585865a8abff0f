SELECT typed_date AS date, marketing_source, operator,
    raw_earnings::INTEGER AS raw_earnings, visits::INTEGER AS visits, signups::INTEGER AS signups,
    file_id, loaded_at
FROM checked_manual
WHERE is_clean

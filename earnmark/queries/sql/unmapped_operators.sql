SELECT operator, count(*) AS feed_rows, count(DISTINCT marketing_source) AS sources,
    min(date) AS first_date, max(date) AS last_date, sum(raw_earnings)::BIGINT AS raw_earnings
FROM earnings_rows
WHERE operator IS NOT NULL AND operator NOT IN (SELECT operator FROM standard_names)
GROUP BY operator

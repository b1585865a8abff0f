SELECT (3 - bit_count(grouping(month, country, operator)))::INTEGER AS level,
    month, country, operator, count(*) AS row_count, count(DISTINCT marketing_source) AS sources,
    coalesce(sum(raw_earnings), 0)::BIGINT AS raw_earnings,
    coalesce(sum(visits), 0)::BIGINT AS visits, coalesce(sum(signups), 0)::BIGINT AS signups
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM standardised_events)
WHERE dataset = 'routy'
GROUP BY ROLLUP (month, country, operator)

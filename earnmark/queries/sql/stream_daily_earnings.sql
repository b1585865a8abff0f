SELECT date, marketing_source, count(*) AS row_count, sum(raw_earnings)::BIGINT AS raw_earnings,
    sum(visits)::BIGINT AS visits, sum(signups)::BIGINT AS signups
FROM network_events
GROUP BY ALL

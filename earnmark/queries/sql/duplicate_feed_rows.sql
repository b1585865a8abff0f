SELECT date, marketing_source, operator, country, raw_earnings, visits, signups,
    count(*) AS copies, count(DISTINCT file_id) AS files, min(file_id) AS first_file_id,
    raw_earnings * (copies - 1) AS excess_earnings
FROM network_events
GROUP BY date, marketing_source, operator, country, raw_earnings, visits, signups
HAVING count(*) > 1

-- Reported events per day and source, given the rows in scope as "click_rows".
WITH per_day AS (
    SELECT date, marketing_source, 'routy' AS dataset, count(*) AS weight, sum(clicks) AS clicks
    FROM click_rows
    GROUP BY date, marketing_source
)
SELECT date, marketing_source,
    sum(raw_earnings * coalesce(weight, 1))::BIGINT AS raw_earnings,
    sum(visits * coalesce(weight, 1))::BIGINT AS visits,
    sum(signups * coalesce(weight, 1))::BIGINT AS signups,
    coalesce(max(clicks), 0)::BIGINT AS clicks
FROM reported_events
LEFT JOIN per_day USING (date, marketing_source, dataset)
GROUP BY date, marketing_source

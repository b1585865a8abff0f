WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month, marketing_source,
        coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(visits), 0)::BIGINT AS visits,
        coalesce(sum(signups), 0)::BIGINT AS signups,
        coalesce(sum(raw_earnings), 0)::BIGINT AS raw_earnings
    FROM (SELECT * FROM reported_events UNION ALL BY NAME SELECT * FROM click_totals)
    WHERE marketing_source IS NOT NULL
    GROUP BY ALL
)
SELECT *, visits / nullif(clicks, 0) AS visit_rate, signups / nullif(visits, 0) AS signup_rate,
    raw_earnings / nullif(clicks, 0) AS earnings_per_click
FROM months

WITH states AS (
    SELECT date, marketing_source, commission AS closed FROM commission_as_of
    UNION ALL BY NAME
    SELECT date, marketing_source, commission AS latest FROM reported_commission_per_source
),
compared AS (
    SELECT date, marketing_source, coalesce(sum(closed), 0) AS closed,
        coalesce(sum(latest), 0) AS latest
    FROM states
    WHERE date < DATE '2024-02-01'
    GROUP BY ALL
)
SELECT date_trunc('month', date)::DATE AS month, marketing_source,
    sum(closed)::BIGINT AS closed_commission, sum(latest)::BIGINT AS current_commission,
    sum(latest - closed)::BIGINT AS adjustment, count(*) FILTER (closed != latest) AS changed_days
FROM compared
GROUP BY ALL
HAVING adjustment != 0

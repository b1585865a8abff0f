WITH summed AS (
    SELECT date, marketing_source,
        sum(total_earnings)::BIGINT AS total_earnings, sum(visits)::BIGINT AS total_visits
    FROM scraper_gap_fill
    GROUP BY ALL
)
SELECT today.*,
    today.total_earnings - yesterday.total_earnings AS earnings_change,
    greatest(earnings_change, 0) AS raw_earnings,
    greatest(today.total_visits - yesterday.total_visits, 0) AS visits
FROM summed AS today
LEFT JOIN summed AS yesterday
    ON yesterday.date = today.date - 1
    AND yesterday.marketing_source IS NOT DISTINCT FROM today.marketing_source

WITH grid AS (
    SELECT operator, marketing_source, unnest((SELECT list(date) FROM calendar_days)) AS date
    FROM (SELECT DISTINCT operator, marketing_source FROM clean_scraper_feed)
),
placed AS (
    SELECT date, operator, marketing_source, total_earnings AS amount, visits AS seen,
        row_number() OVER (ORDER BY date, amount NULLS FIRST, seen NULLS FIRST) AS place
    FROM grid
    LEFT JOIN clean_scraper_feed USING (date, operator, marketing_source)
)
SELECT date, operator, marketing_source,
    amount AS raw_total_earnings,
    coalesce(amount, (lag(amount::BIGINT) OVER series + lead(amount) OVER series) // 2)::INTEGER
        AS total_earnings,
    seen AS raw_visits,
    coalesce(seen, (lag(seen::BIGINT) OVER series + lead(seen) OVER series) // 2)::INTEGER AS visits
FROM placed
WINDOW series AS (PARTITION BY operator, marketing_source ORDER BY place)

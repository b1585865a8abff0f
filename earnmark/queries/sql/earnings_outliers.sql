WITH daily AS (
    SELECT date, marketing_source, coalesce(sum(raw_earnings), 0)::BIGINT AS raw_earnings
    FROM reported_events
    WHERE marketing_source IS NOT NULL
    GROUP BY ALL
),
levels AS (
    SELECT marketing_source, median(raw_earnings) AS usual
    FROM daily
    GROUP BY ALL
    HAVING count(*) >= 14
),
spreads AS (
    SELECT marketing_source, usual, median(abs(raw_earnings - usual)) AS spread
    FROM daily
    JOIN levels USING (marketing_source)
    GROUP BY ALL
)
SELECT daily.*, usual, spread, (raw_earnings - usual) / spread AS score
FROM daily
JOIN spreads USING (marketing_source)
WHERE spread > 0 AND abs(raw_earnings - usual) > 50 * spread

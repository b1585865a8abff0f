WITH mentions AS (
    SELECT marketing_source, true AS is_feed FROM earnings_rows
    UNION ALL BY NAME
    SELECT marketing_source, false AS is_feed, calc_formula, usable FROM current_deals
),
days AS (
    SELECT marketing_source, count(*) FILTER (is_feed) AS feed_rows,
        count(*) FILTER (NOT is_feed) AS deal_rows,
        count(DISTINCT calc_formula) FILTER (usable) AS usable_formulas,
        CASE
            WHEN feed_rows = 0 THEN 'unused' WHEN deal_rows = 0 THEN 'default'
            WHEN usable_formulas = 0 THEN 'broken' WHEN usable_formulas > 1 THEN 'conflict'
            ELSE 'own'
        END AS status
    FROM mentions
    WHERE marketing_source != 'Default'
    GROUP BY marketing_source
)
SELECT * EXCLUDE (deal) FROM ({days_with_deal})

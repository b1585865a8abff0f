WITH models(model, feeds) AS (
    VALUES
        ('reported_commission_per_source', ['routy', 'manual', 'voluum']),
        ('reported_commission_per_operator', ['routy', 'manual']),
        ('scraped_commission_per_source', ['scrapers', 'voluum']),
        ('scraped_commission_per_operator', ['scrapers']),
        ('total_commission_per_source', ['routy', 'manual', 'scrapers', 'voluum']),
        ('total_commission_per_operator', ['routy', 'manual', 'scrapers'])
),
verdicts AS (
    SELECT model,
        (SELECT count(*) FROM checked_feeds WHERE NOT is_clean AND list_contains(feeds, dataset))
            AS rejected_rows,
        (SELECT count(*) FROM current_deals WHERE NOT usable AND ends_with(model, 'source'))
            AS bad_deals,
        ends_with(model, 'source') AND 'Default' NOT IN (SELECT marketing_source FROM own_deals)
            AS default_missing
    FROM models
)
SELECT *, rejected_rows = 0 AND bad_deals = 0 AND NOT default_missing AS published FROM verdicts

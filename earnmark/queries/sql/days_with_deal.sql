-- The rows in scope as "days", each with the label and formula of its deal in force.
SELECT days.*,
    if(own.formula IS NULL, fallback.deal, own.deal) AS deal,
    coalesce(own.formula, fallback.formula) AS formula
FROM days
LEFT JOIN own_deals AS own ON own.marketing_source = days.marketing_source
LEFT JOIN own_deals AS fallback ON fallback.marketing_source = 'Default'

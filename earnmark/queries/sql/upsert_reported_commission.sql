SELECT coalesce(latest.date, closed.date) AS date,
    coalesce(latest.marketing_source, closed.marketing_source) AS marketing_source,
    CASE WHEN closed.date IS NULL THEN 'insert' WHEN latest.date IS NULL THEN 'delete' ELSE 'update'
    END AS action,
    latest.* EXCLUDE (date, marketing_source),
    closed.commission AS old_commission
FROM (SELECT * FROM reported_commission_per_source EXCEPT SELECT * FROM commission_as_of) AS latest
FULL JOIN (SELECT * FROM commission_as_of EXCEPT SELECT * FROM reported_commission_per_source)
    AS closed
    ON closed.date = latest.date
    AND closed.marketing_source IS NOT DISTINCT FROM latest.marketing_source

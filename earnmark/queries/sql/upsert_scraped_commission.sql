WITH different AS (
    (SELECT * FROM scraped_commission_per_source EXCEPT ALL SELECT * FROM scraped_commission_as_of)
    UNION ALL
    (SELECT * FROM scraped_commission_as_of EXCEPT ALL SELECT * FROM scraped_commission_per_source)
)
SELECT *,
    EXISTS (
        SELECT 1 FROM different
        WHERE different.date = latest.date
            AND different.marketing_source IS NOT DISTINCT FROM latest.marketing_source
    ) AS changed
FROM scraped_commission_per_source AS latest

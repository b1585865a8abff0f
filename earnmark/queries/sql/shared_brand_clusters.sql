WITH RECURSIVE links AS (
    SELECT DISTINCT voluum_brand, marketing_source
    FROM brand_mapping
    WHERE voluum_brand IS NOT NULL AND marketing_source IS NOT NULL
),
reach(marketing_source, other) AS (
    SELECT marketing_source, marketing_source FROM links
    UNION
    SELECT reach.marketing_source, far.marketing_source
    FROM reach
    JOIN links AS near ON near.marketing_source = reach.other
    JOIN links AS far ON far.voluum_brand = near.voluum_brand
),
members AS (SELECT marketing_source, min(other) AS cluster FROM reach GROUP BY marketing_source),
brands AS (SELECT DISTINCT cluster, voluum_brand FROM members JOIN links USING (marketing_source)),
sizes AS (
    SELECT cluster, count(DISTINCT voluum_brand) AS cluster_brands,
        coalesce(sum(clicks), 0)::BIGINT AS cluster_clicks
    FROM brands
    LEFT JOIN clean_click_feed USING (voluum_brand)
    GROUP BY cluster
)
SELECT marketing_source, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_sources,
    cluster_brands, cluster_clicks
FROM members
JOIN sizes USING (cluster)

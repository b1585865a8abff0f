SELECT date, marketing_source, sum(clicks)::BIGINT AS clicks
FROM clean_click_feed
JOIN (SELECT DISTINCT voluum_brand, marketing_source FROM brand_mapping) USING (voluum_brand)
WHERE marketing_source IS NOT NULL
GROUP BY ALL

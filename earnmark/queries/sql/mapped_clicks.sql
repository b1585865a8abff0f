SELECT date, marketing_source, clicks
FROM clean_click_feed
LEFT JOIN brand_mapping USING (voluum_brand)

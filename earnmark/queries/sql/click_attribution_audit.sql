WITH counted AS (
    SELECT date, coalesce(clicks, 0) AS clicks,
        (
            SELECT count(marketing_source) FROM brand_mapping AS links
            WHERE links.voluum_brand = tracked.voluum_brand
        ) AS matches
    FROM clean_click_feed AS tracked
),
credited AS (SELECT date, sum(clicks) AS credit FROM merged_daily_per_source GROUP BY date)
SELECT date, sum(clicks)::BIGINT AS tracked_clicks,
    sum(if(matches = 0, clicks, 0))::BIGINT AS unmapped_clicks,
    sum(clicks * matches)::BIGINT AS attributed_clicks,
    coalesce(max(credit), 0)::BIGINT AS credited_clicks,
    attributed_clicks + unmapped_clicks - tracked_clicks AS extra_clicks
FROM counted
LEFT JOIN credited USING (date)
GROUP BY date

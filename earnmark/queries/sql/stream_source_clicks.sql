SELECT date_trunc('week', date)::DATE AS week_start, marketing_source,
    count(*) AS click_rows, sum(clicks)::BIGINT AS clicks
FROM mapped_clicks
GROUP BY ALL

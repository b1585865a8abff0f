WITH click_rows AS (SELECT * FROM mapped_clicks)
SELECT * FROM ({merged_days})

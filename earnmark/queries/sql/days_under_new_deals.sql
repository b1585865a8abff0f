WITH landing_files AS (SELECT * FROM deal_files),
new_log AS ({log_after_load}),
new_deals AS ({deals_after_load})
SELECT * FROM (
    WITH file_load_log AS (SELECT * FROM new_log),
    raw_deals AS (SELECT * FROM new_deals)
    SELECT * FROM ({priced_reported_days})
)

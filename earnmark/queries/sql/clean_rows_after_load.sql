WITH file_load_log AS (SELECT * FROM log_after_load),
raw_routy AS (SELECT * FROM routy_after_load),
raw_manual AS (SELECT * FROM manual_after_load),
raw_scrapers AS (SELECT * FROM scrapers_after_load),
raw_voluum AS (SELECT * FROM voluum_after_load)
SELECT * FROM ({clean_feed_rows})

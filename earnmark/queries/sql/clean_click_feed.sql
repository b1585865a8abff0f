SELECT typed_date AS date, voluum_brand, clicks::INTEGER AS clicks, file_id, loaded_at
FROM checked_voluum
WHERE is_clean

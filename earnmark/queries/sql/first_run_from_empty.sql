WITH file_load_log AS (
    SELECT file_id AS id, dataset, file_name, current_localtimestamp() AS loaded_at
    FROM picked_files WHERE is_sound
),
raw_routy AS (
    SELECT fields[1] AS date, fields[2] AS marketing_source, fields[3] AS operator,
        fields[4] AS country, fields[5] AS countrycode, fields[6] AS raw_earnings,
        fields[7] AS visits, fields[8] AS signups, file_id
    FROM loaded_records WHERE dataset = 'routy'
),
raw_manual AS (
    SELECT fields[1] AS date, fields[2] AS marketing_source, fields[3] AS operator,
        fields[4] AS raw_earnings, fields[5] AS visits, fields[6] AS signups, file_id
    FROM loaded_records WHERE dataset = 'manual'
),
raw_voluum AS (
    SELECT fields[1] AS date, fields[2] AS voluum_brand, fields[3] AS clicks, file_id
    FROM loaded_records WHERE dataset = 'voluum'
),
raw_deals AS (
    SELECT fields[1] AS marketing_source, fields[2] AS deal, fields[3] AS comments, file_id
    FROM loaded_records WHERE dataset = 'deals'
),
raw_voluum_mapper AS (
    SELECT fields[1] AS voluum_brand, fields[2] AS marketing_source, file_id
    FROM loaded_records WHERE dataset = 'voluum_mapper'
)
SELECT * FROM ({reported_commission_per_source})

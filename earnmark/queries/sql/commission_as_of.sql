WITH earlier_log AS (
    SELECT * FROM file_load_log
    WHERE dataset NOT IN ('routy', 'manual', 'voluum') OR loaded_at < TIMESTAMP '2024-02-01'
)
SELECT * FROM (
    WITH file_load_log AS (SELECT * FROM earlier_log)
    SELECT * FROM ({reported_commission_per_source})
)

WITH entries AS (
    SELECT *, lead(id) OVER (PARTITION BY file_name ORDER BY id) AS next_id
    FROM file_load_log
    WHERE dataset = 'routy'
),
-- Giving every entry a dataset of its own makes all versions current at once.
all_versions AS (
    WITH file_load_log AS (SELECT id, id::VARCHAR AS dataset, file_name, loaded_at FROM entries)
    SELECT * FROM ({network_events})
),
lives AS (
    SELECT date, marketing_source, id, next_id, coalesce(sum(raw_earnings), 0) AS amount
    FROM all_versions
    JOIN entries ON id = file_id
    GROUP BY ALL
),
moments AS (SELECT DISTINCT date, marketing_source, unnest([id, next_id]) AS file_id FROM lives),
states AS (
    SELECT moments.*,
        sum(if(id <= file_id AND coalesce(file_id < next_id, true), amount, 0))::BIGINT
            AS raw_earnings
    FROM moments
    JOIN lives
        ON lives.date = moments.date
        AND lives.marketing_source IS NOT DISTINCT FROM moments.marketing_source
    WHERE file_id IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *, raw_earnings - lag(raw_earnings, 1, 0) OVER replay AS earnings_change
    FROM states
    WINDOW replay AS (PARTITION BY date, marketing_source ORDER BY file_id)
)
SELECT *, lead(file_id) OVER (PARTITION BY date, marketing_source ORDER BY file_id) AS next_file_id
FROM changes
WHERE earnings_change != 0

WITH entries AS (
    SELECT id AS file_id, id > min(id) OVER (PARTITION BY dataset, file_name) AS is_correction
    FROM file_load_log
),
counted AS (
    SELECT dataset, (loaded_at::DATE - typed_date)::INTEGER AS days_late,
        count(*) AS row_count, count(*) FILTER (is_correction) AS corrected_rows
    FROM checked_feeds
    JOIN entries USING (file_id)
    WHERE is_clean
    GROUP BY ALL
)
SELECT *,
    sum(row_count) OVER (PARTITION BY dataset ORDER BY days_late)
        / sum(row_count) OVER (PARTITION BY dataset) AS loaded_share
FROM counted

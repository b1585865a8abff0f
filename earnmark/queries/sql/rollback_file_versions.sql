WITH entries AS (
    SELECT *, loaded_at >= TIMESTAMP '2024-03-15' AS is_undone
    FROM file_load_log
    LEFT JOIN feed_rows_per_load USING (id)
    WHERE dataset IN ('routy', 'manual', 'scrapers', 'voluum')
)
SELECT dataset, file_name, count(*) FILTER (is_undone) AS versions_deleted,
    coalesce(sum(row_count) FILTER (is_undone), 0)::BIGINT AS rows_deleted,
    max(id) FILTER (NOT is_undone) AS restored_id,
    coalesce(arg_max(coalesce(row_count, 0), id) FILTER (NOT is_undone), 0) AS rows_restored
FROM entries
GROUP BY dataset, file_name
HAVING versions_deleted > 0

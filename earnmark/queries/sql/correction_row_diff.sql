WITH corrected AS (
    SELECT file_name, list(id ORDER BY id DESC) AS ids
    FROM file_load_log
    WHERE dataset = 'routy'
    GROUP BY file_name
    HAVING count(*) > 1
),
sides AS (SELECT file_name, ids[1] AS new_id, unnest(ids[:2]) AS file_id FROM corrected)
SELECT file_name, date, marketing_source, operator, country, countrycode,
    raw_earnings, visits, signups,
    count(*) FILTER (file_id != new_id) AS old_copies,
    count(*) FILTER (file_id = new_id) AS new_copies
FROM raw_routy
JOIN sides USING (file_id)
GROUP BY ALL
HAVING old_copies != new_copies

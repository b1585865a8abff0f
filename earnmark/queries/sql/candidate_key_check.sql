WITH subsets AS (
    SELECT dataset, unnest([
        'date', 'marketing_source', 'operator', 'date,marketing_source', 'date,operator',
        'marketing_source,operator', 'date,marketing_source,operator'
    ]) AS key_columns
    FROM (SELECT unnest(['routy', 'manual', 'scrapers']) AS dataset)
),
combinations AS (
    SELECT dataset, key_columns,
        if(contains(key_columns, 'date'), date::VARCHAR, '') AS key_date,
        if(contains(key_columns, 'source'), marketing_source, '') AS key_source,
        if(contains(key_columns, 'operator'), operator, '') AS key_operator,
        count(*) AS copies
    FROM earnings_rows
    JOIN subsets USING (dataset)
    GROUP BY ALL
)
SELECT dataset, key_columns, count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys, coalesce(max(copies), 0) AS max_rows,
    coalesce(sum(copies) FILTER (key_source IS NULL OR key_operator IS NULL), 0)::BIGINT
        AS null_rows,
    repeated_keys = 0 AND null_rows = 0 AS is_key
FROM subsets
LEFT JOIN combinations USING (dataset, key_columns)
GROUP BY dataset, key_columns

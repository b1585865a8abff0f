WITH links AS (
    SELECT mapping AS kind, from_name AS name, to_name AS target FROM current_mappings
    UNION ALL
    SELECT 'source', marketing_source, voluum_brand FROM brand_mapping
)
SELECT kind, name, count(*) AS mapping_rows, count(DISTINCT target) AS targets,
    min(target) AS first_target, max(target) AS last_target
FROM links
WHERE name IS NOT NULL
GROUP BY kind, name
HAVING count(*) > 1

SELECT 'operator' AS mapping, variants AS from_name, std_operator AS to_name, country,
    file_id, loaded_at
FROM operator_mapping
UNION ALL
SELECT 'brand', voluum_brand, marketing_source, NULL, file_id, loaded_at
FROM brand_mapping

SELECT variants AS operator, min(std_operator) AS standard_name
FROM operator_mapping
WHERE variants IS NOT NULL AND std_operator IS NOT NULL
GROUP BY variants

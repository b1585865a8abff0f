SELECT * EXCLUDE (standard_name) REPLACE (coalesce(standard_name, operator) AS operator)
FROM earnings_rows
LEFT JOIN standard_names USING (operator)

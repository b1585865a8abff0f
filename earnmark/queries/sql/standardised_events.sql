SELECT * EXCLUDE (standard_name) REPLACE (coalesce(standard_name, operator) AS operator)
FROM reported_events
LEFT JOIN standard_names USING (operator)

SELECT marketing_source, deal, calc_formula AS formula
FROM current_deals
WHERE usable AND marketing_source IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY marketing_source ORDER BY formula, deal NULLS FIRST) = 1

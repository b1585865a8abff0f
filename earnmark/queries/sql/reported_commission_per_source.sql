SELECT * EXCLUDE (deal, formula, formula_value) FROM priced_reported_days

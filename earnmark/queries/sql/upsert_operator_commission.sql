SELECT latest.*, closed.commission AS old_commission, closed.month IS NULL AS is_new
FROM reported_commission_per_operator AS latest
LEFT JOIN operator_commission_as_of AS closed
    ON closed.month = latest.month AND closed.operator IS NOT DISTINCT FROM latest.operator

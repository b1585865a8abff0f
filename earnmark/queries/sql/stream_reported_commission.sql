SELECT * FROM reported_commission_per_source

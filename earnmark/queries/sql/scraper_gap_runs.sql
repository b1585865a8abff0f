SELECT marketing_source, operator, previous_date + 1 AS first_day, date - 1 AS last_day,
    (last_day - first_day + 1)::INTEGER AS missing_days,
    previous_total AS total_before, total_earnings AS total_after,
    total_after::BIGINT - total_before AS unseen_earnings
FROM series_steps
WHERE date - previous_date > 1

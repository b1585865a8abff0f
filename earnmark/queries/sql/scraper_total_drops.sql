SELECT *, previous_total::BIGINT - total_earnings AS drop_amount,
    (
        SELECT min(later.date) FROM series_steps AS later
        WHERE later.marketing_source = fall.marketing_source AND later.operator = fall.operator
            AND later.date > fall.date AND later.total_earnings >= fall.previous_total
    ) AS recovered_on
FROM series_steps AS fall
WHERE total_earnings < previous_total

-- The rows in scope as "days", each with its deal, the formula's value and the commission.
WITH RECURSIVE running(source_day, program, operands) AS (
    SELECT source_day, coalesce(program, []), []::BIGINT[]
    FROM days_with_deal AS source_day
    LEFT JOIN postfix_formulas AS compiled ON compiled.formula = source_day.formula
    UNION ALL
    SELECT source_day, program[2:],
        [
            try_cast(CASE program[1]
                WHEN '+' THEN operands[2]::HUGEINT + operands[1]
                WHEN '-' THEN operands[2]::HUGEINT - operands[1]
                WHEN '*' THEN operands[2]::HUGEINT * operands[1]
                WHEN '/' THEN operands[2]::HUGEINT // nullif(operands[1], 0)
                WHEN 'raw_earnings' THEN source_day.raw_earnings
                WHEN 'visits' THEN source_day.visits
                WHEN 'signups' THEN source_day.signups
                WHEN 'clicks' THEN source_day.clicks
                ELSE try_cast(program[1] AS HUGEINT)
            END AS BIGINT)
        ] || if(program[1] IN ('+', '-', '*', '/'), operands[3:], operands)
    FROM running
    WHERE len(program) > 0
)
SELECT source_day.*, operands[1] AS formula_value,
    coalesce(if(formula_value < 0, 0, formula_value), source_day.raw_earnings) AS commission
FROM running
WHERE len(program) = 0

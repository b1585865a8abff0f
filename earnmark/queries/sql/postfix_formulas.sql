-- Each formula in postfix order. A sign becomes a zero and an operator that binds tightest.
WITH RECURSIVE shunting(formula, tokens, pending, program, after_operand) AS (
    SELECT DISTINCT formula, regexp_extract_all(lower(formula), '\w+|[^ ]') || [')'],
        ['('], []::VARCHAR[], false
    FROM own_deals
    UNION ALL
    SELECT formula,
        if(step = 'pop', tokens, tokens[2:]),
        CASE step
            WHEN 'operand' THEN pending
            WHEN 'sign' THEN ['sign' || tokens[1]] || pending
            WHEN 'push' THEN [tokens[1]] || pending
            ELSE pending[2:]
        END,
        program || CASE step
            WHEN 'operand' THEN [tokens[1]] WHEN 'sign' THEN ['0'] WHEN 'pop' THEN [pending[1][-1]]
            ELSE []
        END,
        step NOT IN ('sign', 'push')
    FROM (
        SELECT *,
            CASE
                WHEN regexp_matches(tokens[1], '\w') THEN 'operand'
                WHEN tokens[1] = '(' THEN 'push'
                WHEN NOT after_operand THEN 'sign'
                WHEN pending[1] = '(' THEN if(tokens[1] = ')', 'close', 'push')
                WHEN pending[1] IN ('+', '-') AND tokens[1] IN ('*', '/') THEN 'push'
                ELSE 'pop'
            END AS step
        FROM shunting
        WHERE len(tokens) > 0
    )
)
SELECT formula, program FROM shunting WHERE len(tokens) = 0

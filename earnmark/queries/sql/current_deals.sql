WITH formulas AS (
    SELECT marketing_source, deal, replace(comments, 'total commision=', '') AS calc_formula,
        file_id, loaded_at,
        regexp_replace(
            translate(calc_formula, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ#', 'abcdefghijklmnopqrstuvwxyz?'),
            '[0-9]{1,18}|raw_earnings|visits|signups|clicks', '#', 'g'
        ) AS outline,
        [if(b = '(', 1, -1) FOR b IN regexp_extract_all(calc_formula, '[()]')] || [0] AS brackets
    FROM raw_deals
    JOIN current_file_versions ON id = file_id
)
SELECT marketing_source, deal, calc_formula,
    coalesce(
        regexp_full_match(outline, '[-+( ]*#[ )]*([-+*/][-+( ]*#[ )]*)*')
        AND list_sum(brackets) = 0
        AND list_min([list_sum(brackets[:n]) FOR n IN generate_series(1, len(brackets))]) >= 0,
        false
    ) AS usable,
    file_id, loaded_at
FROM formulas

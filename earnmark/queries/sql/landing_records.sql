-- The records after the header of every waiting file, each as a list of values.
WITH texts AS (
    SELECT path, regexp_replace(content, '\r\n?', chr(10), 'g') AS body,
        regexp_extract_all(
            if(ends_with(body, chr(10)), body, body || chr(10)), '(?:[^",\n]|"[^"]*")*[,\n]'
        ) AS pieces
    FROM landing_files
),
pieces AS (
    SELECT path, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM texts
),
cells AS (
    SELECT path, place,
        replace(regexp_replace(nullif(piece[:-2], ''), '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"')
            AS cell,
        count(*) FILTER (ends_with(piece, chr(10))) OVER (
            PARTITION BY path ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS record
    FROM pieces
)
SELECT path, list(cell ORDER BY place) AS fields FROM cells WHERE record > 0 GROUP BY path, record

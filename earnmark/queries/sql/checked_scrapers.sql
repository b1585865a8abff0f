WITH feed AS (SELECT *, [total_earnings, visits] AS numbers FROM raw_scrapers)
SELECT *, ['total_earnings', 'visits'] AS number_names FROM ({typed_rows})

WITH feed AS (SELECT *, [raw_earnings, visits, signups] AS numbers FROM raw_routy)
SELECT *, ['raw_earnings', 'visits', 'signups'] AS number_names FROM ({typed_rows})

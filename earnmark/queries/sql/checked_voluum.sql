WITH feed AS (SELECT *, [clicks] AS numbers FROM raw_voluum)
SELECT *, ['clicks'] AS number_names FROM ({typed_rows})

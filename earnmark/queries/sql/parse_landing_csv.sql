SELECT file_name, fields[1] AS date, fields[2] AS marketing_source, fields[3] AS operator,
    fields[4] AS country, fields[5] AS countrycode, fields[6] AS raw_earnings,
    fields[7] AS visits, fields[8] AS signups
FROM loaded_records
WHERE dataset = 'routy'

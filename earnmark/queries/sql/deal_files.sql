SELECT * FROM landing_files WHERE path = 'deals.csv' OR starts_with(path, 'deals/')

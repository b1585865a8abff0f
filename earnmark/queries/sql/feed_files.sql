SELECT * FROM landing_files WHERE regexp_matches(path, '^(routy|manual|scrapers|voluum)/')

SELECT unnest(generate_series(DATE '2023-10-01', DATE '2024-03-28', INTERVAL 1 DAY))::DATE AS date

SELECT day::DATE AS date, strftime(day, '%Y%m%d')::INT AS date_key, year(day)::INT AS year,
       month(day)::INT AS month_num, strftime(day, '%b') AS month, 'Q' || quarter(day) AS quarter,
       week(day)::INT AS week_of_year, strftime(day, '%a') AS day_name, isodow(day) > 5 AS is_weekend
FROM generate_series(DATE '2025-01-01', DATE '2027-06-30', INTERVAL 1 DAY) days(day)

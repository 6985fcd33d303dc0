SELECT strftime(day, '%Y%m%d')::INT AS date_id,
       day::DATE AS full_date,
       year(day)::INT AS year,
       quarter(day)::INT AS quarter,
       month(day)::INT AS month,
       monthname(day) AS month_name,
       week(day)::INT AS week,
       dayname(day) AS day_of_week,
       (isodow(day) >= 6)::INT AS is_weekend
FROM generate_series(DATE '2024-07-31', DATE '2026-07-31', INTERVAL 1 DAY) AS days(day)

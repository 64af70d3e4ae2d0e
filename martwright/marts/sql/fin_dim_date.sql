SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, CAST(day AS DATE) AS full_date,
       CAST(year(day) AS INTEGER) AS calendar_year, CAST(quarter(day) AS INTEGER) AS calendar_quarter,
       CAST(month(day) AS INTEGER) AS calendar_month, monthname(day) AS month_name,
       CAST(dayofmonth(day) AS INTEGER) AS day_of_month, dayname(day) AS day_of_week,
       month(full_date + 1) <> calendar_month AS is_month_end,
       quarter(full_date + 1) <> calendar_quarter AS is_quarter_end,
       year(full_date + 1) <> calendar_year AS is_year_end,
       day_of_week IN ('Saturday', 'Sunday') AS is_weekend, date_key // 100 AS year_month
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(day)

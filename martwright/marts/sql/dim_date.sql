-- uses: stage_time_log, stage_expenses
SELECT year_month * 100 + 1 AS date_key, make_date(year_month // 100, year_month % 100, 1) AS month_start_date,
       year_month % 100 AS month, (year_month % 100 + 2) // 3 AS quarter, year_month // 100 AS year
FROM (SELECT year_month FROM stage_time_log UNION SELECT year_month FROM stage_expenses)

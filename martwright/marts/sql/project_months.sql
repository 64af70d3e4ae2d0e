-- Each project's months from its start through its end or the as-of date, the last partial one included.
-- uses: stage_projects, fin_dim_date
SELECT project_id, date_key AS month_key, full_date AS month_end, year_month,
       full_date > coalesce(actual_end_date, planned_end_date, DATE '2025-06-30') AS is_partial
FROM stage_projects
JOIN fin_dim_date ON full_date BETWEEN coalesce(actual_start_date, planned_start_date)
                                   AND last_day(coalesce(actual_end_date, planned_end_date, DATE '2025-06-30'))
WHERE is_month_end AND full_date <= DATE '2025-06-30'

-- uses: consultant_months, dim_consultant, dim_title, dim_business_unit, dim_date
SELECT row_number() OVER (ORDER BY consultant_id NULLS LAST, month_start_date NULLS LAST) AS hr_monthly_key,
       consultant_key, title_key, business_unit_key, date_key, consultant_id, month_start_date,
       billable_hours, non_billable_hours,
       CAST(billable_hours + non_billable_hours AS DECIMAL(20, 2)) AS total_hours_worked,
       160 AS available_hours, billable_hours / 160 AS utilization_rate, annual_salary, payroll_amount,
       CAST(promotions > 0 AS INTEGER) AS is_promoted, headcount_flag
FROM (SELECT *, unnest(range(greatest(promotions, 1))) FROM consultant_months)
LEFT JOIN dim_title USING (title_id)
LEFT JOIN dim_business_unit USING (business_unit_id)
LEFT JOIN dim_date USING (month_start_date)
LEFT JOIN dim_consultant USING (consultant_id)

-- uses: typed_time_log, typed_expenses, stage_deliverables
WITH bookings AS (
    SELECT deliverable_id, project_id, work_date AS day, hours_worked
    FROM typed_time_log JOIN stage_deliverables USING (deliverable_id)
    UNION ALL BY NAME
    SELECT deliverable_id, project_id, expense_date AS day, expense_amount, is_billable
    FROM typed_expenses JOIN stage_deliverables USING (deliverable_id, project_id)
)
SELECT deliverable_id, CAST(date_trunc('month', day) AS DATE) AS month_start_date, project_id,
       CAST(coalesce(sum(hours_worked), 0) AS DECIMAL(20, 2)) AS actual_hours,
       CAST(coalesce(sum(expense_amount), 0) AS DECIMAL(20, 2)) AS actual_expenses,
       CAST(coalesce(sum(expense_amount) FILTER (is_billable = 1), 0) AS DECIMAL(20, 2)) AS billable_expenses,
       CAST(coalesce(sum(expense_amount) FILTER (is_billable = 0), 0) AS DECIMAL(20, 2)) AS non_billable_expenses
FROM bookings
WHERE day IS NOT NULL
GROUP BY ALL

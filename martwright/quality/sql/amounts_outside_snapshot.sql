-- uses: project_monthly_revenue, project_monthly_labor, project_monthly_expense, project_month_spine, stage_projects
WITH amounts AS (
    FROM project_monthly_revenue
    UNION ALL BY NAME FROM project_monthly_labor
    UNION ALL BY NAME FROM project_monthly_expense
),
starts AS (
    SELECT project_id, true AS is_known,
           CAST(strftime(coalesce(actual_start_date, planned_start_date), '%Y%m') AS INTEGER) AS first_month
    FROM stage_projects
)
SELECT project_id, year_month,
       CASE WHEN is_known IS NULL THEN 'unknown_project' WHEN first_month IS NULL THEN 'no_start'
            WHEN year_month < first_month OR year_month < 202001 THEN 'too_early' ELSE 'too_late' END AS reason,
       coalesce(max(revenue_recognized), 0) AS revenue_recognized, coalesce(max(labor_cost), 0) AS labor_cost,
       coalesce(max(expense_cost), 0) AS expense_cost
FROM amounts
ANTI JOIN project_month_spine USING (project_id, year_month)
LEFT JOIN starts USING (project_id)
GROUP BY ALL

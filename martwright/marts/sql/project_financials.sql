-- The financial measures of all project months. A partial month comes last, so it affects no other.
-- uses: project_months, stage_projects, fin_dim_project
-- uses: project_monthly_revenue, project_monthly_labor, project_monthly_expense
WITH amounts AS (
    SELECT project_id, month_key, is_partial, coalesce(revenue_recognized, 0) AS revenue,
           coalesce(labor_cost, 0) AS labor, coalesce(expense_cost, 0) AS expense
    FROM project_months
    LEFT JOIN project_monthly_revenue USING (project_id, year_month)
    LEFT JOIN project_monthly_labor USING (project_id, year_month)
    LEFT JOIN project_monthly_expense USING (project_id, year_month)
),
outlook AS (
    SELECT *, sum(revenue) OVER so_far AS earned, sum(labor + expense) OVER so_far AS spent,
           greatest(spent, coalesce(estimated_budget, 0)) AS final_cost,
           if(project_type = 'Fixed', contract_value, NULL) AS agreed,
           nullif(coalesce(nullif(agreed, 0), earned), 0) AS margin_base
    FROM amounts
    JOIN stage_projects USING (project_id)
    WINDOW so_far AS (PARTITION BY project_id ORDER BY month_key)
)
SELECT project_id, month_key, is_partial, project_key, client_key, business_unit_key, outlook.contract_value,
       revenue AS revenue_recognized, CAST(earned AS DECIMAL(24, 4)) AS cumulative_revenue,
       labor AS labor_cost, expense AS expense_cost, labor + expense AS total_cost, spent AS cumulative_cost,
       final_cost - spent AS forecast_remaining_cost, final_cost AS expected_total_cost,
       coalesce(agreed, earned) - final_cost AS expected_profit,
       100 * (margin_base - final_cost) / margin_base AS profit_margin_pct, outlook.progress_pct
FROM outlook
JOIN fin_dim_project USING (project_id)
WHERE is_current

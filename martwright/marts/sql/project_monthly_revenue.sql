-- uses: costed_time_log, stage_billing_rates, stage_deliverables, stage_expenses, stage_projects
WITH items(project_type, project_id, year_month, amount) AS (
    SELECT 'Time and Material', project_id, year_month, CAST(hours_worked * billing_rate AS DECIMAL(24, 4))
    FROM costed_time_log JOIN stage_billing_rates USING (project_id, title_id)
    UNION ALL
    SELECT 'Time and Material', project_id, year_month, expense_amount FROM stage_expenses WHERE is_billable
    UNION ALL
    SELECT 'Fixed', project_id, CAST(strftime(invoiced_date, '%Y%m') AS INTEGER), price
    FROM stage_deliverables WHERE price IS NOT NULL AND invoiced_date IS NOT NULL
)
SELECT project_id, year_month, CAST(sum(amount) AS DECIMAL(24, 4)) AS revenue_recognized
FROM items
SEMI JOIN stage_projects USING (project_id, project_type)
GROUP BY ALL

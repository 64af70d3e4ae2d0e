-- uses: fact_project_financial_snapshot, fact_labor_cost, fact_project_expense, fin_dim_date, fin_dim_project
-- uses: fin_dim_client, dim_business_unit, fin_dim_consultant, fin_dim_deliverable, dim_title, dim_expense_category
SELECT 'financial_conformed' AS schema_name, 'fin_dim_businessunit' AS table_name, count(*) AS row_count,
       CAST(NULL AS DOUBLE) AS control_total
FROM dim_business_unit
UNION ALL SELECT 'financial_conformed', 'fin_dim_client', count(*), NULL FROM fin_dim_client
UNION ALL SELECT 'financial_conformed', 'fin_dim_consultant', count(*), NULL FROM fin_dim_consultant
UNION ALL SELECT 'financial_conformed', 'fin_dim_date', count(*), NULL FROM fin_dim_date
UNION ALL SELECT 'financial_conformed', 'fin_dim_project', count(*), NULL FROM fin_dim_project
UNION ALL SELECT 'financial', 'dim_consultant_title', count(*), NULL FROM dim_title
UNION ALL SELECT 'financial', 'dim_expense_category', count(*), NULL FROM dim_expense_category
UNION ALL SELECT 'financial', 'fin_dim_deliverable', count(*), NULL FROM fin_dim_deliverable
UNION ALL SELECT 'financial', 'fact_project_expense', count(*), coalesce(sum(expense_amount), 0)
FROM fact_project_expense
UNION ALL SELECT 'financial', 'fact_labor_cost', count(*), coalesce(sum(labor_cost_amount), 0) FROM fact_labor_cost
UNION ALL SELECT 'financial', 'fact_project_financial_snapshot', count(*), coalesce(sum(revenue_recognized), 0)
FROM fact_project_financial_snapshot

-- uses: fin_dim_date, dim_business_unit, fin_dim_client, fin_dim_consultant, fin_dim_project, fin_dim_deliverable
-- uses: dim_title, dim_expense_category, fact_project_expense, fact_labor_cost, fact_project_financial_snapshot
WITH own_keys(table_name, column_name, cells) AS (
    SELECT 'fin_dim_date', 'date_key', list(CAST(date_key AS VARCHAR)) FROM fin_dim_date
    UNION ALL SELECT 'fin_dim_businessunit', 'business_unit_key', list(hash_key) FROM dim_business_unit
    UNION ALL SELECT 'fin_dim_client', 'client_key', list(client_key) FROM fin_dim_client
    UNION ALL SELECT 'fin_dim_consultant', 'consultant_key', list(consultant_key) FROM fin_dim_consultant
    UNION ALL SELECT 'fin_dim_project', 'project_key', list(project_key) FROM fin_dim_project
    UNION ALL SELECT 'fin_dim_deliverable', 'deliverable_key', list(deliverable_key) FROM fin_dim_deliverable
    UNION ALL SELECT 'dim_consultant_title', 'title_key', list(hash_key) FROM dim_title
    UNION ALL SELECT 'dim_expense_category', 'category_key', list(category_key) FROM dim_expense_category
    UNION ALL SELECT 'fact_project_expense', 'expense_key', list(expense_key) FROM fact_project_expense
),
results(table_name, column_name, test_name, checked, failed) AS (
    SELECT table_name, column_name, 'not_null', len(cells), len(cells) - list_count(cells) FROM own_keys
    UNION ALL
    SELECT table_name, column_name, 'unique', len(cells), len([n FOR n IN map_values(list_histogram(cells)) IF n > 1])
    FROM own_keys
    UNION ALL
    SELECT 'fact_labor_cost', 'consultant_id, deliverable_id, month_key', 'unique', CAST(sum(n) AS BIGINT),
           count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM fact_labor_cost GROUP BY consultant_id, deliverable_id, month_key)
    UNION ALL
    SELECT 'fact_project_financial_snapshot', 'project_id, month_key', 'unique', CAST(sum(n) AS BIGINT),
           count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM fact_project_financial_snapshot GROUP BY project_id, month_key)
    UNION ALL
    SELECT 'fin_dim_project', 'client_key', 'relationships', count(*),
           count(client_key) FILTER (client_key NOT IN (SELECT client_key FROM fin_dim_client))
    FROM fin_dim_project
    UNION ALL
    SELECT 'fin_dim_project', 'business_unit_key', 'relationships', count(*),
           count(business_unit_key) FILTER (business_unit_key NOT IN (SELECT hash_key FROM dim_business_unit))
    FROM fin_dim_project
    UNION ALL
    SELECT 'fin_dim_consultant', 'business_unit_key', 'relationships', count(*),
           count(business_unit_key) FILTER (business_unit_key NOT IN (SELECT hash_key FROM dim_business_unit))
    FROM fin_dim_consultant
)
SELECT table_name, column_name, test_name, coalesce(checked, 0) AS rows_checked, coalesce(failed, 0) AS failures,
       failures = 0 AS passed
FROM results

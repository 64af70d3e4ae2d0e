-- uses: stage_expenses, fin_dim_project
SELECT md5(expense_id) AS expense_key, expense_id, expense_date_key AS date_key,
       (SELECT project_key FROM fin_dim_project WHERE is_current AND project_id = line.project_id) AS project_key,
       (SELECT md5(deliverableid) FROM deliverable WHERE deliverableid = line.deliverable_id) AS deliverable_key,
       md5(category_name) AS category_key, expense_amount, is_billable, description
FROM stage_expenses AS line

-- Every expense line, dated or not, with its flag as exported.
SELECT
    recordid AS expense_id, projectid AS project_id, deliverableid AS deliverable_id,
    TRY_CAST(regexp_extract(expense_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS expense_date,
    amount AS expense_amount, description, category AS category_name, is_billable
FROM project_expense

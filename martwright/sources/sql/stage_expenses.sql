-- uses: typed_expenses
SELECT * REPLACE (is_billable IS NOT DISTINCT FROM 1 AS is_billable),
       CAST(strftime(expense_date, '%Y%m') AS INTEGER) AS year_month,
       CAST(strftime(expense_date, '%Y%m%d') AS INTEGER) AS expense_date_key
FROM typed_expenses
WHERE expense_date IS NOT NULL

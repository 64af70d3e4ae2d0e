-- uses: stage_expenses
SELECT project_id, year_month, CAST(sum(expense_amount) AS DECIMAL(20, 2)) AS expense_cost,
       CAST(sum(if(is_billable, expense_amount, 0)) AS DECIMAL(20, 2)) AS billable_expense_amount
FROM stage_expenses
GROUP BY ALL

-- uses: stage_expenses
SELECT project_id, expense_date, expense_amount, description, min(expense_id) AS first_expense_id,
       count(DISTINCT expense_id) AS claims, count(*) AS lines,
       CAST(sum(expense_amount) - expense_amount AS DECIMAL(20, 2)) AS excess_amount
FROM stage_expenses
GROUP BY project_id, expense_date, expense_amount, description,
         CASE WHEN expense_amount IS NULL OR description IS NULL THEN expense_id END
HAVING lines > 1

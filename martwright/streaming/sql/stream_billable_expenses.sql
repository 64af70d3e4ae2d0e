-- uses: stage_expenses
SELECT category_name, year_month, count(*) AS expense_count, CAST(sum(expense_amount) AS DECIMAL(20, 2)) AS total_amount
FROM (SELECT DISTINCT ON (expense_id) * FROM stage_expenses)
WHERE is_billable
GROUP BY ALL

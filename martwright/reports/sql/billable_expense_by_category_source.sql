-- uses: typed_expenses
SELECT category_name, count(*) AS expense_count, CAST(sum(expense_amount) AS DECIMAL(20, 2)) AS total_amount
FROM typed_expenses
WHERE is_billable = 1 AND year(expense_date) = 2024
GROUP BY ALL
ORDER BY total_amount DESC

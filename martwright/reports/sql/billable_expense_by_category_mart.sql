-- uses: billable_expense_by_category_source
SELECT * FROM billable_expense_by_category_source WHERE category_name IS NOT NULL ORDER BY total_amount DESC

-- uses: stage_expenses
SELECT DISTINCT category_name, md5(category_name) AS category_key FROM stage_expenses WHERE category_name IS NOT NULL

-- uses: billable_expense_by_category_source, fact_project_expense, dim_expense_category
WITH mart AS (
    SELECT category_name, count(*) AS lines, CAST(sum(expense_amount) AS DECIMAL(20, 2)) AS amount
    FROM fact_project_expense
    JOIN dim_expense_category USING (category_key)
    WHERE is_billable AND date_key // 10000 = 2024
    GROUP BY ALL
)
SELECT coalesce(source.category_name, mart.category_name) AS category_name,
       coalesce(expense_count, 0) AS source_count, coalesce(lines, 0) AS mart_count,
       total_amount AS source_amount, amount AS mart_amount,
       source_count = mart_count AND source_amount IS NOT DISTINCT FROM mart_amount AS is_match
FROM billable_expense_by_category_source AS source
FULL JOIN mart ON source.category_name IS NOT DISTINCT FROM mart.category_name

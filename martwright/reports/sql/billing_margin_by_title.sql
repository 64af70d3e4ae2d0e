-- uses: fact_labor_cost, dim_title
WITH quarters AS (
    SELECT title_id, month_key // 10000 AS calendar_year, (month_key // 100 % 100 + 2) // 3 AS calendar_quarter,
           count(DISTINCT consultant_id) AS consultants, CAST(sum(hours_worked) AS DECIMAL(20, 2)) AS hours_worked,
           CAST(sum(billing_amount) AS DECIMAL(24, 4)) AS billing_amount, sum(labor_cost_amount) AS labor_cost
    FROM fact_labor_cost AS fact
    JOIN dim_title ON hash_key = fact.title_key
    WHERE fact.billing_amount IS NOT NULL AND labor_cost_amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, billing_amount / nullif(hours_worked, 0) AS avg_billing_rate,
       100 * (billing_amount - labor_cost) / nullif(billing_amount, 0) AS margin_pct
FROM quarters

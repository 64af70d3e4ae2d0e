-- uses: fact_project_financial_snapshot, dim_business_unit
SELECT business_unit_id, month_key, business_unit_name, count(*) AS projects,
       CAST(sum(revenue_recognized) AS DECIMAL(24, 4)) AS revenue, sum(total_cost) AS total_cost,
       CAST(sum(revenue) OVER (PARTITION BY business_unit_id, month_key // 10000 ORDER BY month_key) AS DECIMAL(24, 4))
           AS ytd_revenue
FROM fact_project_financial_snapshot AS fact
JOIN dim_business_unit ON hash_key = fact.business_unit_key
GROUP BY business_unit_id, month_key, business_unit_name

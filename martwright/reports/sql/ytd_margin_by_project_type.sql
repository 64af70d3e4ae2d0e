-- uses: fact_project_financial_snapshot, fin_dim_project
SELECT project_type, count(DISTINCT fact.project_id) AS projects,
       CAST(sum(revenue_recognized) AS DECIMAL(24, 4)) AS revenue, sum(fact.total_cost) AS total_cost,
       revenue - sum(fact.total_cost) AS profit, 100 * profit / nullif(revenue, 0) AS margin_pct
FROM fact_project_financial_snapshot AS fact
JOIN fin_dim_project USING (project_key)
WHERE month_key BETWEEN 20250101 AND 20250630
GROUP BY project_type

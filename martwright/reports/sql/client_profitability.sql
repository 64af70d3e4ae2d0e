-- uses: fact_project_financial_snapshot, fin_dim_client
WITH years AS (
    SELECT client_id, month_key // 10000 AS calendar_year, client_name, state, count(DISTINCT project_id) AS projects,
           CAST(sum(revenue_recognized) AS DECIMAL(24, 4)) AS revenue, sum(total_cost) AS total_cost
    FROM fact_project_financial_snapshot
    JOIN fin_dim_client USING (client_key)
    GROUP BY ALL
)
SELECT *, 100 * (revenue - total_cost) / nullif(revenue, 0) AS margin_pct,
       rank() OVER (PARTITION BY state, calendar_year ORDER BY revenue DESC) AS state_rank
FROM years

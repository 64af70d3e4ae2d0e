-- uses: project_monthly_labor, fact_labor_cost, fact_project_financial_snapshot
SELECT CAST(through AS INTEGER) AS year_month,
       (SELECT coalesce(sum(labor_cost), 0) FROM project_monthly_labor AS labor
        WHERE labor.year_month BETWEEN 202501 AND through) AS source_cost,
       (SELECT coalesce(sum(labor_cost_amount), 0) FROM fact_labor_cost
        WHERE month_key // 100 BETWEEN 202501 AND through) AS labor_fact_cost,
       (SELECT coalesce(sum(labor_cost), 0) FROM fact_project_financial_snapshot
        WHERE month_key // 100 BETWEEN 202501 AND through) AS snapshot_cost
FROM generate_series(202501, 202506) AS months(through)

-- uses: fact_project_financial_snapshot, stage_projects
SELECT project_id, estimated_budget,
       min(month_key) FILTER (round(cumulative_cost, 2) > estimated_budget) AS first_month_key,
       CAST(count(*) FILTER (round(cumulative_cost, 2) > estimated_budget) AS INTEGER) AS months_over,
       last(cumulative_cost ORDER BY month_key) AS latest_cost, 100 * latest_cost / estimated_budget AS budget_used_pct
FROM fact_project_financial_snapshot
JOIN stage_projects USING (project_id)
WHERE estimated_budget > 0
GROUP BY project_id, estimated_budget
HAVING months_over > 0

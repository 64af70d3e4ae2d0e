-- uses: stage_projects, fact_project_financial_snapshot, fact_project_delivery_snapshot
WITH outlook AS (SELECT DISTINCT ON (project_id) * FROM fact_project_financial_snapshot ORDER BY month_key DESC),
work AS (
    SELECT *, month_start_date = max(month_start_date) OVER (PARTITION BY deliverable_id) AS is_latest
    FROM fact_project_delivery_snapshot
)
SELECT project_id, project_status, month_key, cumulative_revenue, cumulative_cost, expected_profit,
       count(DISTINCT deliverable_id) AS active_deliverables,
       CAST(coalesce(sum(actual_hours), 0) AS DECIMAL(20, 2)) AS actual_hours,
       count(*) FILTER (is_latest AND is_delayed = 1) AS delayed_deliverables,
       CAST(coalesce(sum(forecast_hours_remaining) FILTER (is_latest), 0) AS DECIMAL(20, 2)) AS hours_remaining
FROM stage_projects
LEFT JOIN outlook USING (project_id)
LEFT JOIN work USING (project_id)
GROUP BY ALL

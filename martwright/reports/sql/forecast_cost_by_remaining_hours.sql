-- uses: project_month_spine, project_monthly_labor, stage_projects
SELECT spine.project_id, month_key, CAST(coalesce(sum(total_hours), 0) AS DECIMAL(20, 2)) AS cumulative_hours,
       coalesce(sum(labor_cost), 0) AS cumulative_labor_cost,
       if(cumulative_hours > 0, cumulative_labor_cost / cumulative_hours, NULL) AS avg_cost_rate,
       CAST(planned_hours - cumulative_hours AS DECIMAL(20, 2)) AS remaining_hours,
       remaining_hours * avg_cost_rate AS forecast_remaining_cost
FROM project_month_spine AS spine
JOIN stage_projects USING (project_id)
LEFT JOIN project_monthly_labor AS labor ON labor.project_id = spine.project_id AND labor.year_month <= spine.year_month
GROUP BY spine.project_id, month_key, planned_hours

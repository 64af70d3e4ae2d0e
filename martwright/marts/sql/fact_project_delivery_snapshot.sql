-- uses: deliverable_monthly_activity, stage_deliverables
-- uses: dim_project, dim_deliverable, dim_client, dim_business_unit, dim_date
SELECT deliverable_id, month_start_date,
       rank() OVER (ORDER BY project_id, deliverable_id, month_start_date) AS project_delivery_snapshot_key,
       project_key, deliverable_key, client_key, business_unit_key, date_key, project_id, work.planned_hours,
       actual_hours, actual_expenses, billable_expenses, non_billable_expenses, progress_pct AS progress,
       CAST(work.planned_hours - least(work.planned_hours, sum(actual_hours) OVER so_far) AS DECIMAL(20, 2))
           AS forecast_hours_remaining,
       CAST(coalesce(work.submission_date, last_day(month_start_date)) - work.due_date AS INTEGER)
           AS schedule_variance_days,
       if(schedule_variance_days > 0 AND (work.submission_date IS NOT NULL OR work.deliverable_status <> 'Completed'),
          1, 0) AS is_delayed
FROM deliverable_monthly_activity
JOIN stage_deliverables AS work USING (deliverable_id, project_id)
JOIN dim_deliverable USING (deliverable_id, project_id)
JOIN dim_project USING (project_id)
JOIN dim_client USING (client_id)
JOIN dim_business_unit USING (business_unit_id)
JOIN dim_date USING (month_start_date)
WINDOW so_far AS (PARTITION BY deliverable_id ORDER BY month_start_date)

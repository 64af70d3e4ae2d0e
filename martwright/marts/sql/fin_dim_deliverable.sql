-- uses: stage_deliverables, fin_dim_project
SELECT deliverable_id, md5(deliverable_id) AS deliverable_key,
       (SELECT project_key FROM fin_dim_project WHERE is_current AND project_id = work.project_id) AS project_key,
       project_id, deliverable_name,
       CAST(strftime(planned_start_date, '%Y%m%d') AS INTEGER) AS planned_start_date_key,
       CAST(strftime(due_date, '%Y%m%d') AS INTEGER) AS due_date_key,
       CAST(strftime(actual_start_date, '%Y%m%d') AS INTEGER) AS actual_start_date_key,
       CAST(strftime(submission_date, '%Y%m%d') AS INTEGER) AS submission_date_key,
       CAST(strftime(invoiced_date, '%Y%m%d') AS INTEGER) AS invoiced_date_key,
       planned_hours, price, deliverable_status, progress_pct
FROM stage_deliverables AS work

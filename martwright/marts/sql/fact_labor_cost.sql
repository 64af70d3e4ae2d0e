-- uses: costed_time_log, stage_projects, stage_billing_rates, consultant_cost_rates
-- uses: fin_dim_consultant, fin_dim_project, dim_title
WITH work AS (
    SELECT consultant_id AS who, deliverable_id, project_id AS project, project_type, month_end_date_key AS month_key,
           CAST(sum(hours_worked) AS DECIMAL(20, 2)) AS hours, min(work_date) AS day
    FROM costed_time_log
    JOIN stage_projects USING (project_id)
    GROUP BY ALL
)
SELECT who AS consultant_id, deliverable_id, month_key,
       (SELECT consultant_key FROM fin_dim_consultant AS version
        WHERE version.consultant_id = who
          AND day BETWEEN version.valid_from AND coalesce(version.valid_to, day)) AS consultant_key,
       md5(deliverable_id) AS deliverable_key,
       (SELECT project_key FROM fin_dim_project WHERE is_current AND project_id = project) AS project_key,
       (SELECT hash_key FROM dim_title WHERE title_id = period.title_id) AS title_key,
       hours AS hours_worked, hourly_cost_rate AS internal_cost_rate, hours * hourly_cost_rate AS labor_cost_amount,
       rates.billing_rate, CAST(hours * rates.billing_rate AS DECIMAL(24, 4)) AS billing_amount
FROM work
LEFT JOIN consultant_cost_rates AS period
       ON period.consultant_id = who AND day BETWEEN period.valid_from AND coalesce(period.valid_to, DATE '9999-12-31')
LEFT JOIN stage_billing_rates AS rates
       ON rates.project_id = if(project_type = 'Time and Material', project, NULL) AND rates.title_id = period.title_id

-- uses: typed_time_log, events_in_force
SELECT CASE WHEN work_date IS NULL THEN 'bad_date'
            WHEN deliverableid IS NULL THEN 'unknown_deliverable'
            WHEN project.projectid IS NULL THEN 'unknown_project'
            WHEN start_date IS NULL THEN 'no_event'
            WHEN NOT sets_salary THEN 'other_event'
            WHEN salary IS NULL THEN 'no_salary'
            WHEN project_type = 'Time and Material' AND rate IS NULL THEN 'no_billing_rate'
            ELSE 'priced' END AS reason,
       CAST(strftime(work_date, '%Y%m') AS INTEGER) AS year_month, count(*) AS entries,
       CAST(coalesce(sum(hours_worked), 0) AS DECIMAL(20, 2)) AS hours_worked
FROM typed_time_log AS entry
ASOF LEFT JOIN events_in_force AS event ON event.consultant_id = entry.consultant_id AND start_date <= work_date
LEFT JOIN deliverable ON deliverableid = deliverable_id
LEFT JOIN project ON project.projectid = deliverable.projectid
LEFT JOIN billing_rate ON billing_rate.projectid = project.projectid AND titleid = title_id
GROUP BY ALL

SELECT
    deliverableid AS deliverable_id, projectid AS project_id, deliverable_name,
    TRY_CAST(regexp_extract(created_at, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS created_at_ts,
    price,
    TRY_CAST(regexp_extract(planned_start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS planned_start_date,
    TRY_CAST(regexp_extract(actual_start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS actual_start_date,
    planned_hours,
    TRY_CAST(regexp_extract(due_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS due_date,
    status AS deliverable_status, progress AS progress_pct,
    TRY_CAST(regexp_extract(submission_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS submission_date,
    TRY_CAST(regexp_extract(invoiced_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS invoiced_date,
    TRY_CAST(regexp_extract(last_update, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS last_update_ts
FROM deliverable

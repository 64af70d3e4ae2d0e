SELECT
    projectid AS project_id,
    TRY_CAST(regexp_extract(created_at, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS created_at_ts,
    clientid AS client_id, unitid AS business_unit_id, project_name, project_type,
    price AS contract_value, estimated_budget, planned_hours,
    TRY_CAST(regexp_extract(planned_start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS planned_start_date,
    TRY_CAST(regexp_extract(planned_end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS planned_end_date,
    status AS project_status,
    TRY_CAST(regexp_extract(actual_start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS actual_start_date,
    TRY_CAST(regexp_extract(actual_end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS actual_end_date,
    progress AS progress_pct,
    TRY_CAST(regexp_extract(last_update, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS last_update_ts
FROM project

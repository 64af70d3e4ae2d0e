-- Each project once per extract.
SELECT DISTINCT
    projectid AS project_id, extracted_at,
    project_name, project_type, clientid AS client_id, unitid AS business_unit_id,
    price AS contract_value, estimated_budget, planned_hours,
    TRY_CAST(regexp_extract(planned_start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS planned_start_date,
    TRY_CAST(regexp_extract(planned_end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS planned_end_date,
    status AS project_status,
    TRY_CAST(regexp_extract(actual_start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS actual_start_date,
    TRY_CAST(regexp_extract(actual_end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS actual_end_date,
    progress AS progress_pct
FROM project_extract

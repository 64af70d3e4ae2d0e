SELECT
    recordid AS record_id, consultantid AS consultant_id, titleid AS title_id, event_type, salary,
    TRY_CAST(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS start_date,
    TRY_CAST(regexp_extract(last_update, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS last_update_ts
FROM title_history

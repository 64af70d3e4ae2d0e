-- Every time entry, dated or not.
SELECT
    recordid AS record_id, consultantid AS consultant_id, deliverableid AS deliverable_id,
    TRY_CAST(regexp_extract(work_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS work_date,
    hours_worked,
    TRY_CAST(regexp_extract(last_update, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS last_update_ts
FROM time_log

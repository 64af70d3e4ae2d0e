-- Every hours report, dated or not.
SELECT
    consultantid AS consultant_id, billable_hours, table_nonbillablehours AS non_billable_hours,
    TRY_CAST(regexp_extract(report_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS report_date
FROM non_billable_hours

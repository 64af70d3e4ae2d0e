-- Every payment, dated or not.
SELECT
    recordid AS record_id, consultantid AS consultant_id, amount,
    TRY_CAST(regexp_extract(payment_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS payment_date
FROM payroll

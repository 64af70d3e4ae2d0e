SELECT
    consultantid AS consultant_id, businessunitid AS business_unit_id, first_name, last_name, email, contact, hire_year,
    TRY_CAST(regexp_extract(last_update, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP) AS last_update_ts
FROM consultant

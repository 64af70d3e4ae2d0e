-- uses: project_snapshot
SELECT scd_id AS project_key, project_id, project_name, project_type, project_status,
       md5(CAST(client_id AS VARCHAR)) AS client_key, md5(CAST(business_unit_id AS VARCHAR)) AS business_unit_key,
       client_id, business_unit_id,
       CAST(strftime(COLUMNS('(.*_date)$'), '%Y%m%d') AS INTEGER) AS "\1_key",
       contract_value, estimated_budget, planned_hours, progress_pct, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM project_snapshot

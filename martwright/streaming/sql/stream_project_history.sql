-- uses: project_snapshot
SELECT project_id, valid_from, valid_to, scd_id, project_status, contract_value, progress_pct, estimated_budget,
       planned_end_date, actual_start_date, actual_end_date
FROM project_snapshot

-- uses: project_snapshot
SELECT new.project_id, new.valid_from AS changed_at,
       concat_ws(',',
           if(new.project_status IS DISTINCT FROM old.project_status, 'project_status', NULL),
           if(new.contract_value IS DISTINCT FROM old.contract_value, 'contract_value', NULL),
           if(new.progress_pct IS DISTINCT FROM old.progress_pct, 'progress_pct', NULL),
           if(new.actual_start_date IS DISTINCT FROM old.actual_start_date, 'actual_start_date', NULL),
           if(new.actual_end_date IS DISTINCT FROM old.actual_end_date, 'actual_end_date', NULL),
           if(new.planned_end_date IS DISTINCT FROM old.planned_end_date, 'planned_end_date', NULL),
           if(new.estimated_budget IS DISTINCT FROM old.estimated_budget, 'estimated_budget', NULL)) AS changed_columns,
       old.project_status AS old_status, new.project_status AS new_status,
       CAST(new.estimated_budget - old.estimated_budget AS DECIMAL(20, 2)) AS budget_change,
       CAST(new.planned_end_date - old.planned_end_date AS INTEGER) AS end_shift_days
FROM project_snapshot AS new
JOIN project_snapshot AS old ON old.project_id = new.project_id AND old.valid_to = new.valid_from

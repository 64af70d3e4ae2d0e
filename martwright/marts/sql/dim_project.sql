SELECT projectid AS project_id, rank() OVER (ORDER BY projectid) AS project_key, project_name, project_type,
       status AS project_status, clientid AS client_id, unitid AS business_unit_id, COLUMNS('_date$'),
       planned_hours, estimated_budget, progress AS project_progress
FROM project

SELECT deliverableid AS deliverable_id, rank() OVER (ORDER BY deliverableid) AS deliverable_key,
       projectid AS project_id, deliverable_name, status AS deliverable_status, COLUMNS('_date$'),
       planned_hours, price, progress AS deliverable_progress
FROM deliverable

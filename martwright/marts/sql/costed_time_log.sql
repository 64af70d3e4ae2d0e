-- Each dated time entry on a known deliverable, with its project and the title and cost of its day.
-- uses: stage_time_log, events_in_force
SELECT entry.*, projectid AS project_id, if(sets_salary, title_id, NULL) AS title_id,
       if(sets_salary, hours_worked * CAST(salary AS DOUBLE) / 2080, NULL) AS cost
FROM stage_time_log AS entry
ASOF LEFT JOIN events_in_force AS event ON event.consultant_id = entry.consultant_id AND start_date <= work_date
JOIN deliverable ON deliverableid = deliverable_id

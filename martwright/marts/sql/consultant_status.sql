-- The career summary of every consultant id that has events.
-- uses: typed_career_events
SELECT consultant_id, count(*) AS event_count,
       min(start_date) FILTER (event_type = 'Hire') AS hire_date,
       max(start_date) FILTER (event_type = 'Layoff') AS termination_date,
       if(termination_date IS NULL, 'Active', 'Terminated') AS employment_status,
       last(title_id ORDER BY start_date NULLS LAST, record_id) AS current_title_id,
       last(salary ORDER BY start_date NULLS LAST, record_id) AS current_annual_salary
FROM typed_career_events
WHERE consultant_id IS NOT NULL
GROUP BY consultant_id

-- uses: typed_career_events
WITH events AS (
    SELECT *, lead(start_date) OVER career AS next_start,
           lead(event_type = 'Layoff', 1, false) OVER career AS is_laid_off
    FROM typed_career_events
    WHERE start_date IS NOT NULL AND event_type IN ('Hire', 'Promotion', 'Raise', 'Layoff')
      AND consultant_id IN (SELECT consultantid FROM consultant)
    WINDOW career AS (PARTITION BY consultant_id ORDER BY start_date, record_id)
)
SELECT record_id, consultant_id, title_id, salary, start_date AS valid_from,
       if(is_laid_off, next_start, next_start - 1) AS valid_to,
       if(is_laid_off, 'Terminated', 'Active') AS employment_status,
       if(is_laid_off, next_start, NULL) AS termination_date, next_start IS NULL AS is_current
FROM events
WHERE event_type <> 'Layoff'

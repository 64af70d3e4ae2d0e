-- The last career event of each consultant and day, ready for an as-of join.
-- uses: typed_career_events
SELECT DISTINCT ON (consultant_id, start_date)
       consultant_id, start_date, event_type, title_id, salary,
       coalesce(event_type IN ('Hire', 'Promotion', 'Raise'), false) AS sets_salary
FROM typed_career_events
WHERE start_date IS NOT NULL
ORDER BY record_id DESC

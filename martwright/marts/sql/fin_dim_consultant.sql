-- uses: stage_title_history, stage_consultants, dim_title
WITH events AS (
    SELECT *, min(start_date) FILTER (event_type = 'Layoff') OVER (PARTITION BY consultant_id) AS first_layoff,
           is_current AND first_layoff IS NOT NULL AS has_left
    FROM stage_title_history
)
SELECT record_id, md5(consultant_id || strftime(start_date, '|%Y-%m-%d')) AS consultant_key, consultant_id,
       first_name, last_name, email, md5(CAST(business_unit_id AS VARCHAR)) AS business_unit_key, hire_year,
       hash_key AS current_title_key, title_id, title_name AS current_title_name, title_level AS current_title_level,
       salary AS current_salary, start_date AS valid_from, if(has_left, first_layoff, end_date) AS valid_to,
       if(has_left, 'Terminated', 'Active') AS employment_status, first_layoff AS termination_date,
       is_current AND NOT has_left AS is_current
FROM events
JOIN stage_consultants USING (consultant_id)
JOIN dim_title USING (title_id)
WHERE event_type IN ('Hire', 'Promotion', 'Raise')

-- uses: stage_consultants, consultant_status
SELECT consultant_id, rank() OVER (ORDER BY consultant_id) AS consultant_key, first_name, last_name,
       first_name || ' ' || last_name AS full_name, email, business_unit_id, hire_year, hire_date, termination_date,
       coalesce(employment_status, 'Active') AS employment_status, current_title_id, current_annual_salary
FROM stage_consultants
LEFT JOIN consultant_status USING (consultant_id)

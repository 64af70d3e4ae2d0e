-- uses: stage_title_history
SELECT record_id, consultant_id, title_id, salary, start_date AS valid_from, end_date AS valid_to,
       salary / 2080 AS hourly_cost_rate
FROM stage_title_history
WHERE event_type IN ('Hire', 'Promotion', 'Raise')

-- uses: dim_business_unit, dim_consultant, typed_career_events
WITH months AS (
    SELECT business_unit_id,
           CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS first_day
    FROM dim_business_unit
),
promotions AS (
    SELECT DISTINCT consultant_id, CAST(date_trunc('month', start_date) AS DATE) AS first_day, true AS is_promoted
    FROM typed_career_events
    WHERE event_type = 'Promotion'
)
SELECT business_unit_id, first_day AS month_start_date,
       count(*) FILTER (hire_date <= last_day(first_day) AND coalesce(termination_date > last_day(first_day), true))
           AS headcount,
       count(*) FILTER (hire_date BETWEEN first_day AND last_day(first_day)) AS hires,
       count(*) FILTER (termination_date BETWEEN first_day AND last_day(first_day)) AS terminations,
       count(is_promoted) AS promoted
FROM months
LEFT JOIN dim_consultant USING (business_unit_id)
LEFT JOIN promotions USING (consultant_id, first_day)
GROUP BY ALL

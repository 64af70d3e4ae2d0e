-- uses: typed_hours_reports, typed_payroll, typed_career_events, events_in_force
-- uses: dim_consultant, dim_business_unit, dim_title
WITH reports AS (SELECT *, CAST(date_trunc('month', report_date) AS DATE) AS month FROM typed_hours_reports),
payments AS (SELECT *, CAST(date_trunc('month', payment_date) AS DATE) AS month FROM typed_payroll),
months(who, first_day) AS (SELECT consultant_id, month FROM reports UNION SELECT consultant_id, month FROM payments)
SELECT who AS consultant_id, first_day AS month_start_date,
       (SELECT business_unit_id FROM dim_business_unit WHERE business_unit_id = person.business_unit_id)
           AS business_unit_id,
       (SELECT title_id FROM dim_title WHERE title_id = event.title_id) AS title_id,
       (SELECT CAST(coalesce(sum(billable_hours), 0) AS DECIMAL(20, 2))
        FROM reports WHERE consultant_id = who AND month = first_day) AS billable_hours,
       (SELECT CAST(coalesce(sum(non_billable_hours), 0) AS DECIMAL(20, 2))
        FROM reports WHERE consultant_id = who AND month = first_day) AS non_billable_hours,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2))
        FROM payments WHERE consultant_id = who AND month = first_day) AS payroll_amount,
       salary AS annual_salary,
       (SELECT count(*) FROM typed_career_events
        WHERE event_type = 'Promotion' AND consultant_id = who AND date_trunc('month', start_date) = first_day)
           AS promotions,
       if(hire_date <= last_day(first_day) AND coalesce(termination_date > last_day(first_day), true), 1, 0)
           AS headcount_flag
FROM months
ASOF LEFT JOIN events_in_force AS event ON event.consultant_id = who AND event.start_date <= first_day
LEFT JOIN dim_consultant AS person ON person.consultant_id = who

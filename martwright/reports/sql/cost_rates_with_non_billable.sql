-- uses: stage_payroll, stage_time_log, typed_hours_reports
WITH paid AS (SELECT consultant_id, year_month, sum(amount) AS amount FROM stage_payroll GROUP BY ALL),
logged AS (SELECT consultant_id, year_month, sum(hours_worked) AS hours FROM stage_time_log GROUP BY ALL),
reported AS (
    SELECT consultant_id, CAST(strftime(report_date, '%Y%m') AS INTEGER) AS year_month, sum(non_billable_hours) AS hours
    FROM typed_hours_reports
    GROUP BY ALL
)
SELECT consultant_id, year_month, CAST(amount AS DECIMAL(20, 2)) AS paid_amount,
       CAST(coalesce(logged.hours, 0) AS DECIMAL(20, 2)) AS project_hours,
       CAST(coalesce(reported.hours, 0) AS DECIMAL(20, 2)) AS non_billable_hours,
       CASE WHEN project_hours + non_billable_hours > 0 THEN amount / (project_hours + non_billable_hours) END
           AS hourly_cost_rate,
       hourly_cost_rate * project_hours AS project_cost, hourly_cost_rate * non_billable_hours AS non_billable_cost
FROM paid
FULL JOIN logged USING (consultant_id, year_month)
FULL JOIN reported USING (consultant_id, year_month)
WHERE consultant_id IS NOT NULL AND year_month IS NOT NULL

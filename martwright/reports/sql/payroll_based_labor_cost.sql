-- uses: stage_time_log, stage_payroll, stage_deliverables
WITH rates AS (
    SELECT consultant_id, year_month, pay / hours AS rate
    FROM (SELECT consultant_id, year_month, sum(amount) AS pay FROM stage_payroll GROUP BY ALL)
    JOIN (SELECT consultant_id, year_month, sum(hours_worked) AS hours FROM stage_time_log GROUP BY ALL)
         USING (consultant_id, year_month)
    WHERE hours > 0
)
SELECT project_id, year_month, CAST(coalesce(sum(hours_worked), 0) AS DECIMAL(20, 2)) AS total_hours,
       coalesce(sum(hours_worked * rate), 0) AS labor_cost,
       CAST(coalesce(sum(hours_worked) FILTER (rate IS NULL), 0) AS DECIMAL(20, 2)) AS unrated_hours
FROM stage_time_log
JOIN stage_deliverables USING (deliverable_id)
LEFT JOIN rates USING (consultant_id, year_month)
GROUP BY ALL

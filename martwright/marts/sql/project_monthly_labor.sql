-- uses: costed_time_log
SELECT project_id, year_month, sum(cost) AS labor_cost, CAST(sum(hours_worked) AS DECIMAL(20, 2)) AS total_hours
FROM costed_time_log
GROUP BY ALL

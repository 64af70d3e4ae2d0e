-- uses: costed_time_log
SELECT businessunitid AS staff_unit_id, unitid AS project_unit_id, year_month,
       count(DISTINCT consultant_id) AS consultants,
       CAST(coalesce(sum(hours_worked), 0) AS DECIMAL(20, 2)) AS hours_worked, coalesce(sum(cost), 0) AS labor_cost
FROM costed_time_log
JOIN consultant ON consultantid = consultant_id
JOIN project ON projectid = project_id
GROUP BY ALL

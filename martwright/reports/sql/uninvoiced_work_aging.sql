-- uses: stage_deliverables, stage_projects
WITH waiting AS (
    SELECT client_id, price, CAST(DATE '2025-06-30' - submission_date AS INTEGER) AS age
    FROM stage_deliverables
    JOIN stage_projects USING (project_id)
    WHERE project_type = 'Fixed' AND price IS NOT NULL AND coalesce(invoiced_date > DATE '2025-06-30', true)
)
SELECT client_id,
       CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' ELSE '0-30' END AS age_band,
       count(*) AS deliverables, CAST(sum(price) AS DECIMAL(20, 2)) AS uninvoiced_amount, max(age) AS oldest_days
FROM waiting
WHERE age >= 0
GROUP BY ALL

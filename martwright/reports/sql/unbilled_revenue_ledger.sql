-- uses: stage_deliverables
WITH fixed_price AS (SELECT projectid FROM project WHERE project_type = 'Fixed'),
readings AS (
    SELECT DISTINCT * FROM deliverable_extract
    WHERE price IS NOT NULL AND progress IS NOT NULL AND projectid IN (FROM fixed_price)
),
entries(project_id, day, earned, invoiced) AS (
    SELECT projectid, extracted_at,
           (progress - coalesce(lag(progress) OVER (PARTITION BY deliverableid ORDER BY extracted_at), 0))
               * CAST(price AS DECIMAL(20, 2)) * 0.01,
           0
    FROM readings
    UNION ALL
    SELECT project_id, invoiced_date, 0, price FROM stage_deliverables
    WHERE price IS NOT NULL AND invoiced_date IS NOT NULL AND project_id IN (FROM fixed_price)
),
months AS (
    SELECT project_id, CAST(strftime(day, '%Y%m') AS INTEGER) AS year_month,
           CAST(sum(earned) AS DECIMAL(26, 6)) AS earned_revenue, CAST(sum(invoiced) AS DECIMAL(20, 2)) AS invoiced_revenue
    FROM entries
    GROUP BY ALL
)
SELECT *, CAST(sum(earned_revenue - invoiced_revenue) OVER (PARTITION BY project_id ORDER BY year_month)
               AS DECIMAL(26, 6)) AS unbilled_balance
FROM months

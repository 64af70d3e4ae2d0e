-- uses: consultant_months
WITH bench AS (
    SELECT *, lag(month_start_date) OVER (PARTITION BY consultant_id ORDER BY month_start_date) + INTERVAL 1 MONTH
                  IS DISTINCT FROM month_start_date AS starts_spell
    FROM consultant_months
    WHERE headcount_flag = 1 AND billable_hours < 40
),
spells AS (
    SELECT *, max(month_start_date) FILTER (starts_spell) OVER (PARTITION BY consultant_id ORDER BY month_start_date)
                  AS first_month
    FROM bench
)
SELECT consultant_id, first_month, max(month_start_date) AS last_month, CAST(count(*) AS INTEGER) AS month_count,
       CAST(sum(billable_hours) AS DECIMAL(20, 2)) AS billable_hours,
       CAST(sum(payroll_amount) AS DECIMAL(20, 2)) AS payroll_amount
FROM spells
GROUP BY ALL

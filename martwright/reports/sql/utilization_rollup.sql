-- uses: fact_hr_monthly, dim_business_unit, dim_title
WITH employed AS (
    SELECT DISTINCT consultant_id, month_start_date, business_unit_id AS unit, title_id AS title,
           billable_hours AS hours, payroll_amount AS pay
    FROM fact_hr_monthly
    LEFT JOIN dim_business_unit USING (business_unit_key)
    LEFT JOIN dim_title USING (title_key)
    WHERE headcount_flag = 1
)
SELECT month_start_date, grain, if(grain = 'firm', NULL, unit) AS business_unit_id,
       if(grain = 'title', title, NULL) AS title_id, count(*) AS consultants,
       CAST(sum(hours) AS DECIMAL(20, 2)) AS billable_hours, CAST(sum(pay) AS DECIMAL(20, 2)) AS payroll_amount,
       avg(hours) / 160 AS utilization_rate
FROM (SELECT *, unnest(['firm', 'unit', 'title']) AS grain FROM employed)
GROUP BY ALL

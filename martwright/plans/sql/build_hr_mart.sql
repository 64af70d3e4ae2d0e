-- uses: dim_consultant, dim_title, fact_hr_monthly
SELECT 'fact_hr_monthly' AS table_name, count(*) AS row_count, max(hr_monthly_key) AS max_key,
       CAST(coalesce(sum(payroll_amount), 0) AS DECIMAL(20, 2)) AS control_total
FROM fact_hr_monthly
UNION ALL SELECT 'dim_consultant', count(*), max(consultant_key), NULL FROM dim_consultant
UNION ALL SELECT 'dim_title', count(*), max(title_key), NULL FROM dim_title

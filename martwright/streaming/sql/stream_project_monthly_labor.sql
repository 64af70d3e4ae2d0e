-- uses: project_monthly_labor
SELECT * FROM project_monthly_labor

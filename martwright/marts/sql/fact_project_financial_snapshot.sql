-- uses: project_financials
SELECT * EXCLUDE (is_partial) FROM project_financials WHERE NOT is_partial

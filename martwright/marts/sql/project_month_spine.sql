-- uses: project_months
SELECT * EXCLUDE (is_partial) FROM project_months WHERE NOT is_partial

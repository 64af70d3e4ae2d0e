-- uses: project_runs
SELECT extracted_at AS run_at,
       count(*) FILTER (is_present AND NOT was_present) AS inserted,
       count(*) FILTER (is_changed) AS changed,
       count(*) FILTER (is_present AND was_present AND NOT is_changed) AS unchanged,
       count(*) FILTER (was_present AND NOT is_present) AS deleted,
       count(*) FILTER (is_present) AS open_versions,
       CAST(sum(inserted + changed) OVER (ORDER BY extracted_at) AS BIGINT) AS total_versions
FROM project_runs
GROUP BY extracted_at

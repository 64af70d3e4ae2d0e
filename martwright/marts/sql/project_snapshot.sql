-- uses: project_runs, typed_extracts
WITH moves AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY project_id ORDER BY extracted_at) AS next_move
    FROM project_runs
    WHERE is_changed OR is_present <> was_present
)
SELECT project_id, extracted_at AS valid_from, next_move AS valid_to, extracted_at AS updated_at,
       md5(project_id || strftime(extracted_at, '|%Y-%m-%d %H:%M:%S')) AS scd_id,
       typed_extracts.* EXCLUDE (project_id, extracted_at)
FROM moves
JOIN typed_extracts USING (project_id, extracted_at)

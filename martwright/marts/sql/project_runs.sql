-- Every project at every run: whether it is in this extract and the one before, and whether it changed between them.
-- uses: typed_extracts
WITH grid AS (
    SELECT project_id, extracted_at, seen.project_id IS NOT NULL AS is_present,
           (project_status, contract_value, progress_pct, estimated_budget,
            planned_end_date, actual_start_date, actual_end_date) AS tracked
    FROM (SELECT project_id, unnest((SELECT list(DISTINCT extracted_at) FROM typed_extracts)) AS extracted_at
          FROM (SELECT DISTINCT project_id FROM typed_extracts))
    LEFT JOIN typed_extracts AS seen USING (project_id, extracted_at)
)
SELECT project_id, extracted_at, is_present,
       lag(is_present, 1, false) OVER runs AS was_present,
       is_present AND was_present AND tracked IS DISTINCT FROM lag(tracked) OVER runs AS is_changed
FROM grid
WINDOW runs AS (PARTITION BY project_id ORDER BY extracted_at)

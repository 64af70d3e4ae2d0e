-- uses: stage_deliverables
WITH readings AS (
    SELECT deliverableid AS deliverable_id, extracted_at,
           TRY_CAST(regexp_extract(due_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS due
    FROM deliverable_extract
),
series AS (SELECT deliverable_id, list(due ORDER BY extracted_at) AS dues FROM readings WHERE due NOTNULL GROUP BY ALL)
SELECT deliverable_id, len([n FOR n IN range(1, len(dues)) IF dues[n] <> dues[n + 1]]) AS revisions,
       dues[1] AS first_due_date, dues[-1] AS latest_due_date, CAST(dues[-1] - dues[1] AS INTEGER) AS days_moved,
       project_id, submission_date,
       coalesce(submission_date BETWEEN first_due_date + 1 AND latest_due_date, false) AS hides_delay
FROM series
LEFT JOIN stage_deliverables USING (deliverable_id)
WHERE len(list_distinct(dues)) > 1

-- uses: fact_project_expense, fin_dim_deliverable, fin_dim_client, dim_consultant, fin_dim_project
WITH pairs(source_table, mart_table) AS (
    VALUES ('project_expense', 'fact_project_expense'), ('deliverable', 'fin_dim_deliverable'),
           ('client', 'fin_dim_client'), ('consultant', 'dim_consultant'), ('project', 'fin_dim_project')
),
ids(owner, id) AS (
    SELECT 'project_expense', recordid FROM project_expense
    UNION ALL SELECT 'fact_project_expense', expense_id FROM fact_project_expense
    UNION ALL SELECT 'deliverable', deliverableid FROM deliverable
    UNION ALL SELECT 'fin_dim_deliverable', deliverable_id FROM fin_dim_deliverable
    UNION ALL SELECT 'client', clientid FROM client
    UNION ALL SELECT 'fin_dim_client', client_id FROM fin_dim_client
    UNION ALL SELECT 'consultant', consultantid FROM consultant
    UNION ALL SELECT 'dim_consultant', consultant_id FROM dim_consultant
    UNION ALL SELECT 'project', projectid FROM project
    UNION ALL SELECT 'fin_dim_project', project_id FROM fin_dim_project WHERE is_current
),
counts AS (
    SELECT *,
           (SELECT count(*) FROM ids WHERE owner = source_table) AS source_rows,
           (SELECT count(*) FROM ids WHERE owner = mart_table) AS mart_rows,
           (SELECT count(*) FROM (SELECT id FROM ids WHERE owner = source_table
                                  EXCEPT SELECT id FROM ids WHERE owner = mart_table)) AS missing_ids,
           (SELECT count(*) FROM (SELECT id FROM ids WHERE owner = mart_table
                                  EXCEPT SELECT id FROM ids WHERE owner = source_table)) AS extra_ids
    FROM pairs
)
SELECT *, source_rows = mart_rows AND missing_ids + extra_ids = 0 AS is_match FROM counts

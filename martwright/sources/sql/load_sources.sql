WITH cells(table_name, required, dates, times) AS (
    SELECT 'time_log', [work_date], [work_date], [last_update] FROM time_log
    UNION ALL SELECT 'project_expense', [expense_date], [expense_date], [] FROM project_expense
    UNION ALL SELECT 'payroll', [payment_date], [payment_date], [] FROM payroll
    UNION ALL SELECT 'code_list', [], [], [] FROM code_list
    UNION ALL SELECT 'billing_rate', [], [], [] FROM billing_rate
    UNION ALL SELECT 'client', [], [], [last_update] FROM client
    UNION ALL SELECT 'consultant', [], [], [last_update] FROM consultant
    UNION ALL SELECT 'title_history', [], [start_date], [last_update] FROM title_history
    UNION ALL SELECT 'non_billable_hours', [], [report_date], [] FROM non_billable_hours
    UNION ALL SELECT 'project', [], [planned_start_date, planned_end_date, actual_start_date, actual_end_date],
                     [created_at, last_update] FROM project
    UNION ALL SELECT 'project_extract', [], [planned_start_date, planned_end_date, actual_start_date, actual_end_date],
                     [created_at, last_update] FROM project_extract
    UNION ALL SELECT 'deliverable', [],
                     [planned_start_date, actual_start_date, due_date, submission_date, invoiced_date],
                     [created_at, last_update] FROM deliverable
),
-- A text is readable if parsing and printing it gives the same text.
findings AS (
    SELECT table_name,
           len([x FOR x IN required IF strftime(try_strptime(x, '%Y-%m-%d'), '%Y-%m-%d') = x])
               < len(required) AS rejected,
           len([x FOR x IN dates IF strftime(try_strptime(x, '%Y-%m-%d'), '%Y-%m-%d') IS DISTINCT FROM x])
           + len([x FOR x IN times IF CAST(try_strptime(x, '%Y-%m-%d %H:%M:%S') AS VARCHAR) IS DISTINCT FROM x]) AS bad
    FROM cells
)
SELECT table_name, count(rejected) AS source_rows, count(*) FILTER (NOT rejected) AS staged_rows,
       count(*) FILTER (rejected) AS rejected_rows, CAST(coalesce(sum(bad), 0) AS BIGINT) AS unreadable_values
FROM unnest(['code_list', 'client', 'consultant', 'title_history', 'project', 'project_extract', 'deliverable',
             'billing_rate', 'time_log', 'project_expense', 'payroll', 'non_billable_hours']) AS exports(table_name)
LEFT JOIN findings USING (table_name)
GROUP BY ALL

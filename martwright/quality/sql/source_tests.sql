WITH results(table_name, rows_checked, failures_by_test) AS (
    SELECT 'time_log', count(*), MAP {
        'recordid unique': (SELECT count(*) FROM (SELECT 1 FROM time_log GROUP BY recordid HAVING count(recordid) > 1)),
        'consultantid not_null': count(*) - count(consultantid),
        'deliverableid not_null': count(*) - count(deliverableid),
        'consultantid relationships': count(consultantid) FILTER (consultantid NOT IN (SELECT #1 FROM consultant)),
        'deliverableid relationships': count(deliverableid) FILTER (deliverableid NOT IN (SELECT #1 FROM deliverable))
    } FROM time_log
    UNION ALL
    SELECT 'project_expense', count(*), MAP {
        'recordid unique':
            (SELECT count(*) FROM (SELECT 1 FROM project_expense GROUP BY recordid HAVING count(recordid) > 1)),
        'projectid not_null': count(*) - count(projectid),
        'category not_null': count(*) - count(category),
        'projectid relationships': count(projectid) FILTER (projectid NOT IN (SELECT #1 FROM project)),
        'deliverableid relationships': count(deliverableid) FILTER (deliverableid NOT IN (SELECT #1 FROM deliverable)),
        'is_billable accepted_values': count(*) FILTER (is_billable NOT IN (0, 1))
    } FROM project_expense
    UNION ALL
    SELECT 'payroll', count(*), MAP {
        'recordid unique': (SELECT count(*) FROM (SELECT 1 FROM payroll GROUP BY recordid HAVING count(recordid) > 1)),
        'consultantid relationships': count(consultantid) FILTER (consultantid NOT IN (SELECT #1 FROM consultant))
    } FROM payroll
    UNION ALL
    SELECT 'title_history', count(*), MAP {
        'consultantid relationships': count(consultantid) FILTER (consultantid NOT IN (SELECT #1 FROM consultant)),
        'event_type accepted_values': count(*) FILTER (event_type NOT IN ('Hire', 'Promotion', 'Raise', 'Layoff'))
    } FROM title_history
    UNION ALL
    SELECT 'deliverable', count(*), MAP {
        'projectid relationships': count(projectid) FILTER (projectid NOT IN (SELECT #1 FROM project))
    } FROM deliverable
    UNION ALL
    SELECT 'project', count(*), MAP {
        'project_type accepted_values': count(*) FILTER (project_type NOT IN ('Fixed', 'Time and Material'))
    } FROM project
)
SELECT table_name, split_part(key, ' ', 1) AS column_name, split_part(key, ' ', 2) AS test_name, rows_checked,
       value AS failures, value = 0 AS passed
FROM (SELECT table_name, rows_checked, unnest(map_entries(failures_by_test), recursive := true) FROM results)

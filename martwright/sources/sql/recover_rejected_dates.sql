WITH transactions(table_name, text, quantity) AS (
    SELECT 'time_log', work_date, hours_worked FROM time_log
    UNION ALL SELECT 'project_expense', expense_date, amount FROM project_expense
    UNION ALL SELECT 'payroll', payment_date, amount FROM payroll
),
formats(date_format, shape) AS (
    VALUES ('yyyy-MM-dd', '9999-99-99'), ('MM/dd/yyyy', '99/99/9999'), ('dd.MM.yyyy', '99.99.9999')
),
readings AS (
    SELECT *, try_strptime(text, ['%Y-%m-%d', '%m/%d/%Y', '%d.%m.%Y']) AS day FROM transactions
)
SELECT table_name, date_format, if(shape IS NULL, NULL, CAST(strftime(day, '%Y%m') AS INTEGER)) AS year_month,
       count(*) AS row_count, CAST(coalesce(sum(quantity), 0) AS DECIMAL(20, 2)) AS total
FROM readings
LEFT JOIN formats ON day IS NOT NULL AND shape = regexp_replace(text, '\d', '9', 'g')
GROUP BY ALL

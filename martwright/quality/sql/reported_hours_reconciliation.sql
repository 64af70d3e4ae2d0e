-- uses: typed_hours_reports, stage_time_log
WITH reported AS (
    SELECT consultant_id, CAST(strftime(report_date, '%Y%m') AS INTEGER) AS year_month,
           coalesce(sum(billable_hours), 0) AS hours
    FROM typed_hours_reports
    GROUP BY ALL
),
logged AS (SELECT consultant_id, year_month, coalesce(sum(hours_worked), 0) AS hours FROM stage_time_log GROUP BY ALL)
SELECT consultant_id, year_month, CAST(coalesce(reported.hours, 0) AS DECIMAL(20, 2)) AS reported_hours,
       CAST(coalesce(logged.hours, 0) AS DECIMAL(20, 2)) AS logged_hours,
       CAST(reported_hours - logged_hours AS DECIMAL(20, 2)) AS difference,
       CASE WHEN logged.hours IS NULL THEN 'report_only' WHEN reported.hours IS NULL THEN 'log_only' ELSE 'both' END
           AS found_in
FROM reported
FULL JOIN logged USING (consultant_id, year_month)
WHERE consultant_id IS NOT NULL AND year_month IS NOT NULL

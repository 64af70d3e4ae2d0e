-- uses: typed_time_log
SELECT if(work_date IS NULL, 'rejected', 'staged') AS destination,
       CAST(strftime(work_date, '%Y%m') AS INTEGER) AS year_month, count(*) AS entries,
       count(DISTINCT record_id) AS records, CAST(coalesce(sum(hours_worked), 0) AS DECIMAL(20, 2)) AS hours_worked
FROM typed_time_log
GROUP BY ALL

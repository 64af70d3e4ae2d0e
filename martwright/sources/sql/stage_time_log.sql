-- uses: typed_time_log
SELECT *, CAST(strftime(work_date, '%Y%m') AS INTEGER) AS year_month,
       CAST(strftime(last_day(work_date), '%Y%m%d') AS INTEGER) AS month_end_date_key
FROM typed_time_log
WHERE work_date IS NOT NULL

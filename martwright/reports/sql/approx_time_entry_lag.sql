-- uses: stage_time_log
SELECT year_month, count(*) AS entries, count(*) FILTER (keyed_on > last_day(work_date)) AS after_month_end,
       CAST(quantile_disc(keyed_on - work_date, 0.5) AS INTEGER) AS p50_days,
       CAST(quantile_disc(keyed_on - work_date, 0.95) AS INTEGER) AS p95_days,
       CAST(quantile_disc(keyed_on - work_date, 0.99) AS INTEGER) AS p99_days
FROM (SELECT *, CAST(last_update_ts AS DATE) AS keyed_on FROM stage_time_log WHERE last_update_ts IS NOT NULL)
GROUP BY ALL

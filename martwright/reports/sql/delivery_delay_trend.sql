-- uses: fact_project_delivery_snapshot, dim_business_unit
SELECT business_unit_id, month_start_date, count(*) AS active_deliverables,
       count(*) FILTER (is_delayed = 1) AS delayed_deliverables,
       delayed_deliverables / active_deliverables AS delayed_share,
       avg(schedule_variance_days) FILTER (is_delayed = 1) AS avg_delay_days,
       max(schedule_variance_days) FILTER (is_delayed = 1) AS max_delay_days,
       CAST(sum(actual_hours * is_delayed) AS DECIMAL(20, 2)) AS hours_on_delayed
FROM fact_project_delivery_snapshot
JOIN dim_business_unit USING (business_unit_key)
GROUP BY business_unit_id, month_start_date

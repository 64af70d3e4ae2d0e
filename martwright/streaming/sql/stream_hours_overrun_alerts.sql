-- uses: stage_time_log, stage_deliverables
WITH booked AS (
    SELECT *, sum(hours_worked) OVER (PARTITION BY deliverable_id ORDER BY work_date) AS through_the_day
    FROM stage_time_log
    JOIN stage_deliverables USING (deliverable_id)
    WHERE planned_hours > 0 AND hours_worked IS NOT NULL
)
SELECT deliverable_id, planned_hours, CAST(sum(hours_worked) AS DECIMAL(20, 2)) AS total_hours,
       CAST(total_hours - planned_hours AS DECIMAL(20, 2)) AS hours_over,
       min(work_date) FILTER (through_the_day > planned_hours) AS overrun_date
FROM booked
GROUP BY deliverable_id, planned_hours
HAVING hours_over > 0

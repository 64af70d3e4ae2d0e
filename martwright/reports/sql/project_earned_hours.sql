-- uses: stage_time_log
WITH readings AS (
    SELECT DISTINCT deliverableid, extracted_at, progress * CAST(planned_hours AS DECIMAL(20, 2)) * 0.01 AS worth
    FROM deliverable_extract
    WHERE worth IS NOT NULL
),
entries(deliverableid, year_month, earned, booked) AS (
    SELECT deliverableid, CAST(strftime(extracted_at, '%Y%m') AS INTEGER),
           worth - coalesce(lag(worth) OVER (PARTITION BY deliverableid ORDER BY extracted_at), 0), 0
    FROM readings
    UNION ALL
    SELECT deliverable_id, year_month, 0, coalesce(hours_worked, 0) FROM stage_time_log
)
SELECT projectid AS project_id, year_month, CAST(sum(earned) AS DECIMAL(26, 6)) AS earned_hours,
       CAST(sum(booked) AS DECIMAL(20, 2)) AS booked_hours,
       CAST(sum(earned_hours) OVER so_far AS DECIMAL(26, 6)) AS cumulative_earned_hours,
       CAST(sum(booked_hours) OVER so_far AS DECIMAL(20, 2)) AS cumulative_booked_hours,
       CASE WHEN cumulative_booked_hours > 0 THEN cumulative_earned_hours / cumulative_booked_hours END AS efficiency
FROM entries
JOIN deliverable USING (deliverableid)
WHERE projectid IS NOT NULL
GROUP BY projectid, year_month
WINDOW so_far AS (PARTITION BY projectid ORDER BY year_month)

-- uses: costed_time_log, project_snapshot
SELECT entry.project_id, valid_from, scd_id AS project_key, project_status, count(*) AS entries,
       CAST(sum(hours_worked) AS DECIMAL(20, 2)) AS hours_worked
FROM costed_time_log AS entry
LEFT JOIN project_snapshot AS version
       ON version.project_id = entry.project_id
      AND valid_from <= work_date AND work_date < coalesce(valid_to, 'infinity')
WHERE entry.project_id IS NOT NULL
GROUP BY ALL

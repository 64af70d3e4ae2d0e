-- uses: costed_time_log
WITH RECURSIVE links AS (
    SELECT consultant_id, project_id
    FROM costed_time_log
    WHERE consultant_id IS NOT NULL AND project_id IS NOT NULL
    GROUP BY ALL
    HAVING sum(hours_worked) >= 240
),
reached(origin, consultant_id) AS (
    SELECT consultant_id, consultant_id FROM links
    UNION
    SELECT origin, colleague.consultant_id
    FROM reached
    JOIN links USING (consultant_id)
    JOIN links AS colleague USING (project_id)
    WHERE colleague.consultant_id > origin
),
members AS (SELECT consultant_id, min(origin) AS cluster_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT cluster_id, count(DISTINCT consultant_id) AS cluster_consultants,
           count(DISTINCT project_id) AS cluster_projects
    FROM members
    JOIN links USING (consultant_id)
    GROUP BY ALL
)
SELECT consultant_id, cluster_id, cluster_consultants, cluster_projects FROM members JOIN sizes USING (cluster_id)

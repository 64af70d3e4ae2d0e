-- uses: dim_business_unit, dim_client, dim_project, dim_deliverable, dim_date, fact_project_delivery_snapshot
SELECT 'fact_project_delivery_snapshot' AS table_name, count(*) AS row_count,
       max(project_delivery_snapshot_key) AS max_key,
       CAST(coalesce(sum(actual_hours), 0) AS DECIMAL(20, 2)) AS control_total
FROM fact_project_delivery_snapshot
UNION ALL SELECT 'dim_business_unit', count(*), max(business_unit_key), NULL FROM dim_business_unit
UNION ALL SELECT 'dim_client', count(*), max(client_key), NULL FROM dim_client
UNION ALL SELECT 'dim_project', count(*), max(project_key), NULL FROM dim_project
UNION ALL SELECT 'dim_deliverable', count(*), max(deliverable_key), NULL FROM dim_deliverable
UNION ALL SELECT 'dim_date', count(*), max(date_key), NULL FROM dim_date

-- uses: dim_project, dim_deliverable, dim_client, dim_business_unit, dim_date, fact_project_delivery_snapshot
WITH tested(table_name, cells) AS (
    SELECT 'dim_project', MAP {'project_key': list(project_key::VARCHAR), 'project_id': list(project_id)}
    FROM dim_project
    UNION ALL
    SELECT 'dim_deliverable',
           MAP {'deliverable_key': list(deliverable_key::VARCHAR), 'deliverable_id': list(deliverable_id)}
    FROM dim_deliverable
    UNION ALL
    SELECT 'dim_client', MAP {'client_key': list(client_key), 'client_id': list(client_id)} FROM dim_client
    UNION ALL
    SELECT 'dim_business_unit',
           MAP {'business_unit_key': list(business_unit_key), 'business_unit_id': list(business_unit_id)}
    FROM dim_business_unit
    UNION ALL
    SELECT 'dim_date', MAP {'date_key': list(date_key::VARCHAR), 'month_start_date': list(month_start_date::VARCHAR)}
    FROM dim_date
    UNION ALL
    SELECT 'fact_project_delivery_snapshot',
           MAP {'project_delivery_snapshot_key': list(project_delivery_snapshot_key), 'project_key': list(project_key),
                'deliverable_key': list(deliverable_key), 'date_key': list(date_key)}
    FROM fact_project_delivery_snapshot
),
results AS (
    SELECT table_name, key AS column_name, coalesce(len(value), 0) AS rows_checked,
           coalesce(len(value) - list_count(value), 0) AS not_null,
           coalesce(len([n FOR n IN map_values(list_histogram(value)) IF n > 1]), 0) AS "unique"
    FROM (SELECT table_name, unnest(map_entries(cells), max_depth := 2) FROM tested)
)
SELECT table_name, column_name, test_name, rows_checked, failures, failures = 0 AS passed
FROM results UNPIVOT (failures FOR test_name IN (not_null, "unique"))
WHERE test_name = 'not_null' OR table_name LIKE 'dim%' OR column_name = 'project_delivery_snapshot_key'

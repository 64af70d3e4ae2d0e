-- uses: project_snapshot, build_financial_mart, build_delivery_mart, build_hr_mart, delivery_mart_tests, hr_mart_tests
WITH stored_tables AS (
    SELECT 'history' AS mart, 'project_snapshot' AS table_name, count(*) AS row_count FROM project_snapshot
    UNION ALL SELECT 'financial', table_name, row_count FROM build_financial_mart
    UNION ALL SELECT 'delivery', table_name, row_count FROM build_delivery_mart
    UNION ALL SELECT 'hr', table_name, row_count FROM build_hr_mart
)
SELECT mart, table_name, row_count, CAST(count(*) FILTER (NOT passed) AS INTEGER) AS failed_tests
FROM stored_tables
LEFT JOIN (FROM delivery_mart_tests UNION ALL FROM hr_mart_tests) USING (table_name)
GROUP BY ALL

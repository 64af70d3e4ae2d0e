-- uses: typed_extracts
WITH steps AS (
    SELECT project_id, extracted_at,
           CAST(progress_pct - coalesce(lag(progress_pct) OVER (PARTITION BY project_id ORDER BY extracted_at), 0)
                AS DECIMAL(8, 2)) AS progress_change,
           CAST(progress_change * CAST(contract_value AS DECIMAL(20, 2)) * 0.01 AS DECIMAL(26, 6)) AS revenue_recognized
    FROM typed_extracts
    WHERE project_type = 'Fixed' AND contract_value IS NOT NULL AND progress_pct IS NOT NULL
)
SELECT *, CAST(sum(revenue_recognized) OVER (PARTITION BY project_id ORDER BY extracted_at) AS DECIMAL(26, 6))
              AS cumulative_revenue
FROM steps

-- uses: fact_project_financial_snapshot, fact_labor_cost, fact_project_expense, fin_dim_date, fin_dim_project
-- uses: fin_dim_client, dim_business_unit, fin_dim_consultant, fin_dim_deliverable, dim_title, dim_expense_category
WITH links AS (
    SELECT 'fact_project_financial_snapshot' AS fact_table, *
    FROM (SELECT CAST(COLUMNS('_key$') AS VARCHAR) FROM fact_project_financial_snapshot)
         UNPIVOT INCLUDE NULLS (key FOR key_column IN (*))
    UNION ALL
    SELECT 'fact_labor_cost', *
    FROM (SELECT CAST(COLUMNS('_key$') AS VARCHAR) FROM fact_labor_cost)
         UNPIVOT INCLUDE NULLS (key FOR key_column IN (*))
    UNION ALL
    SELECT 'fact_project_expense', *
    FROM (SELECT CAST(COLUMNS('(date|project|deliverable|category)_key') AS VARCHAR) FROM fact_project_expense)
         UNPIVOT INCLUDE NULLS (key FOR key_column IN (*))
),
members(key_column, key) AS (
    SELECT 'project_key', project_key FROM fin_dim_project
    UNION SELECT unnest(['month_key', 'date_key']), date_key FROM fin_dim_date
    UNION SELECT 'client_key', client_key FROM fin_dim_client
    UNION SELECT 'business_unit_key', hash_key FROM dim_business_unit
    UNION SELECT 'consultant_key', consultant_key FROM fin_dim_consultant
    UNION SELECT 'deliverable_key', deliverable_key FROM fin_dim_deliverable
    UNION SELECT 'title_key', hash_key FROM dim_title
    UNION SELECT 'category_key', category_key FROM dim_expense_category
),
declared(fact_table, key_column) AS (
    SELECT 'fact_project_financial_snapshot', unnest(['month_key', 'project_key', 'client_key', 'business_unit_key'])
    UNION SELECT 'fact_labor_cost',
                 unnest(['month_key', 'consultant_key', 'deliverable_key', 'project_key', 'title_key'])
    UNION SELECT 'fact_project_expense', unnest(['date_key', 'project_key', 'deliverable_key', 'category_key'])
)
SELECT fact_table, key_column, count(links.key_column) AS fact_rows, fact_rows - count(links.key) AS null_rows,
       count(links.key) - count(members.key) AS orphan_rows,
       (SELECT count(key) FROM members WHERE key_column = declared.key_column) - count(DISTINCT members.key)
           AS unused_keys
FROM declared
LEFT JOIN links USING (fact_table, key_column)
LEFT JOIN members USING (key_column, key)
GROUP BY fact_table, declared.key_column

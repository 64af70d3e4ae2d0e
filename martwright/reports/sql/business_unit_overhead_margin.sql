-- uses: business_unit_monthly_revenue, dim_business_unit
WITH overhead AS (
    SELECT business_unit_id, business_unit_name, CAST(replace(yearmonth, '-', '') AS INTEGER) AS year_month,
           sum(amount) AS amount
    FROM indirect_costs
    LEFT JOIN dim_business_unit ON business_unit_id = businessunitid
    WHERE strftime(try_strptime(yearmonth, '%Y-%m'), '%Y-%m') = yearmonth AND yearmonth >= '0001'
    GROUP BY ALL
)
SELECT coalesce(direct.business_unit_id, overhead.business_unit_id) AS business_unit_id,
       coalesce(month_key // 100, overhead.year_month) AS year_month,
       coalesce(direct.business_unit_name, overhead.business_unit_name) AS business_unit_name,
       CAST(coalesce(direct.revenue, 0) AS DECIMAL(24, 4)) AS revenue, coalesce(total_cost, 0) AS direct_cost,
       CAST(coalesce(amount, 0) AS DECIMAL(20, 2)) AS indirect_cost,
       coalesce(direct.revenue, 0) - direct_cost - indirect_cost AS profit,
       100 * profit / nullif(direct.revenue, 0) AS margin_pct
FROM business_unit_monthly_revenue AS direct
FULL JOIN overhead ON overhead.business_unit_id = direct.business_unit_id AND overhead.year_month = month_key // 100

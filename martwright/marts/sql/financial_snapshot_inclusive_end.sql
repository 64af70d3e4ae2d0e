-- uses: project_financials
SELECT project_id, month_key, is_partial, revenue_recognized, cumulative_revenue, total_cost, cumulative_cost,
       forecast_remaining_cost, expected_profit, profit_margin_pct
FROM project_financials

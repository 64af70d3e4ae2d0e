-- uses: stage_payroll, events_in_force
WITH paid AS (
    SELECT consultant_id, year_month, date_trunc('month', payment_date) AS first_day,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS paid_amount
    FROM stage_payroll
    WHERE consultant_id IS NOT NULL
    GROUP BY ALL
)
SELECT paid.consultant_id, year_month, paid_amount,
       -- A twelfth in whole cents, halves away from zero.
       CAST(if(sets_salary, sign(salary) * ((CAST(abs(salary) * 100 AS BIGINT) + 6) // 12) * 0.01, NULL)
            AS DECIMAL(20, 2)) AS expected_amount,
       CAST(paid_amount - expected_amount AS DECIMAL(20, 2)) AS difference,
       CASE WHEN abs(difference) <= 0.01 THEN 'match' WHEN difference > 0 THEN 'over' WHEN difference < 0 THEN 'under'
            ELSE 'no_salary' END AS outcome
FROM paid
ASOF LEFT JOIN events_in_force AS event ON event.consultant_id = paid.consultant_id AND start_date <= first_day

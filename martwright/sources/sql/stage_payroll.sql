-- uses: typed_payroll
SELECT *, CAST(strftime(payment_date, '%Y%m') AS INTEGER) AS year_month
FROM typed_payroll
WHERE payment_date IS NOT NULL

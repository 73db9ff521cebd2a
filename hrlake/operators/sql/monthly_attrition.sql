SELECT strftime(termination_date, '%Y-%m') AS month, department, termination_reason, count(*) AS terminations
FROM silver_employees
WHERE lower(trim(status)) = 'terminated' AND termination_date >= DATE '2025-01-01' AND termination_date < DATE '2025-07-01'
GROUP BY 1, 2, 3

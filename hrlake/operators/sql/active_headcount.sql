SELECT department, false AS is_total, count(*) AS current_headcount
FROM silver_employees WHERE lower(trim(status)) = 'active' GROUP BY department
UNION ALL
SELECT NULL, true, count(*) FROM silver_employees WHERE lower(trim(status)) = 'active'

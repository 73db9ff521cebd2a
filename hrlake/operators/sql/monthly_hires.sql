SELECT strftime(hired_date, '%Y-%m') AS month, department, count(*) AS hires
FROM fact_applications
WHERE hired AND hired_date >= DATE '2025-01-01' AND hired_date < DATE '2025-07-01'
GROUP BY 1, 2

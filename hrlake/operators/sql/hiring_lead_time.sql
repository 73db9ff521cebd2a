SELECT department, CAST(sum(days_to_hire) // count(*) AS INTEGER) AS avg_days_to_hire, count(*) AS n_hires
FROM fact_applications WHERE hired AND days_to_hire > 0 AND days_to_hire < 365 GROUP BY department

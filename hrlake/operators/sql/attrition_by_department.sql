SELECT department, count(*) AS total_employees,
  count(*) FILTER (WHERE coalesce(lower(trim(status)) = 'terminated', false)) AS total_terminated,
  CAST(round(CAST(CAST(count(*) FILTER (WHERE coalesce(lower(trim(status)) = 'terminated', false)) AS DOUBLE) * 100 / count(*) AS DECIMAL(38,12)), 1) AS DOUBLE) AS attrition_rate_pct,
  count(*) FILTER (WHERE lower(trim(termination_reason)) = 'voluntary_resignation') AS voluntary,
  count(*) FILTER (WHERE lower(trim(termination_reason)) IN ('involuntary_performance', 'involuntary_restructuring')) AS involuntary,
  count(*) FILTER (WHERE lower(trim(termination_reason)) = 'unknown') AS unknown_reason,
  CAST(round(CAST(avg(CAST(((year(CASE WHEN coalesce(lower(trim(status)) = 'terminated', false) THEN termination_date ELSE DATE '2025-07-01' END) - year(start_date)) * 12 + month(CASE WHEN coalesce(lower(trim(status)) = 'terminated', false) THEN termination_date ELSE DATE '2025-07-01' END) - month(start_date)) AS DOUBLE)) AS DECIMAL(38,12)), 1) AS DOUBLE) AS avg_tenure_months
FROM silver_employees GROUP BY department

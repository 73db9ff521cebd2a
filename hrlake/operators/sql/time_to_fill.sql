SELECT j.department, j.job_level, count(*) AS filled_requisitions,
  avg(CAST(h.first_hire - j.requisition_open_date AS INTEGER)) AS avg_days_to_fill,
  CAST(quantile_cont(CAST(h.first_hire - j.requisition_open_date AS INTEGER), 0.5) AS DOUBLE) AS median_days_to_fill,
  min(CAST(h.first_hire - j.requisition_open_date AS INTEGER)) AS min_days_to_fill,
  max(CAST(h.first_hire - j.requisition_open_date AS INTEGER)) AS max_days_to_fill
FROM silver_jobs j
JOIN (
  SELECT job_key, min(hired_date) AS first_hire FROM fact_applications
  WHERE hired AND hired_date IS NOT NULL AND job_key IS NOT NULL GROUP BY job_key
) h ON h.job_key = j.job_id
WHERE j.requisition_open_date IS NOT NULL
GROUP BY j.department, j.job_level

SELECT j.job_id, 'open' AS old_status, 'filled' AS new_status, 'STATUS_MISMATCH' AS flag,
  h.n AS confirmed_hires, h.last AS derived_close_date, j.requisition_close_date AS old_close_date
FROM silver_jobs j
JOIN (
  SELECT job_key, count(*) AS n, max(hired_date) AS last FROM fact_applications
  WHERE hired AND hired_date IS NOT NULL AND job_key IS NOT NULL GROUP BY job_key
) h ON h.job_key = j.job_id
WHERE j.status = 'open'

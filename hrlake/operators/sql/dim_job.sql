SELECT job_id AS job_key, job_title, department,
  CAST(CASE department WHEN 'Commercial' THEN 1 WHEN 'Data and Analytics' THEN 2 WHEN 'Finance' THEN 3 WHEN 'Legal and Compliance' THEN 4 WHEN 'Operations' THEN 5 WHEN 'People' THEN 6 WHEN 'Product' THEN 7 WHEN 'Technology' THEN 8 END AS BIGINT) AS department_key,
  location, job_level, employment_type, hiring_manager_id, recruiter_id, headcount_approved, status,
  requisition_open_date, requisition_close_date, target_fill_date,
  CAST(requisition_close_date - requisition_open_date AS INTEGER) AS days_open,
  dq_unclosed_flag
FROM silver_jobs

-- Bronze ats_jobs: every column as text, exact '', 'nan', 'None' as NULL.
SELECT
  CASE WHEN CAST(job_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(job_id AS VARCHAR) END AS job_id,
  CASE WHEN CAST(job_title AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(job_title AS VARCHAR) END AS job_title,
  CASE WHEN CAST(department AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(department AS VARCHAR) END AS department,
  CASE WHEN CAST(location AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(location AS VARCHAR) END AS location,
  CASE WHEN CAST(employment_type AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(employment_type AS VARCHAR) END AS employment_type,
  CASE WHEN CAST(requisition_open_date AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(requisition_open_date AS VARCHAR) END AS requisition_open_date,
  CASE WHEN CAST(requisition_close_date AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(requisition_close_date AS VARCHAR) END AS requisition_close_date,
  CASE WHEN CAST(hiring_manager_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(hiring_manager_id AS VARCHAR) END AS hiring_manager_id,
  CASE WHEN CAST(recruiter_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(recruiter_id AS VARCHAR) END AS recruiter_id,
  CASE WHEN CAST(headcount_approved AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(headcount_approved AS VARCHAR) END AS headcount_approved,
  CASE WHEN CAST(status AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(status AS VARCHAR) END AS status,
  CASE WHEN CAST(target_fill_date AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(target_fill_date AS VARCHAR) END AS target_fill_date,
  CASE WHEN CAST(job_level AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(job_level AS VARCHAR) END AS job_level
FROM ats_jobs

-- Bronze ats_applications: every column as text, exact '', 'nan', 'None' as NULL.
SELECT
  CASE WHEN CAST(application_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(application_id AS VARCHAR) END AS application_id,
  CASE WHEN CAST(candidate_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(candidate_id AS VARCHAR) END AS candidate_id,
  CASE WHEN CAST(job_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(job_id AS VARCHAR) END AS job_id,
  CASE WHEN CAST(source AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(source AS VARCHAR) END AS source,
  CASE WHEN CAST(source_subtype AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(source_subtype AS VARCHAR) END AS source_subtype,
  CASE WHEN CAST(application_date AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(application_date AS VARCHAR) END AS application_date,
  CASE WHEN CAST(current_stage AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(current_stage AS VARCHAR) END AS current_stage,
  CASE WHEN CAST(current_stage_date AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(current_stage_date AS VARCHAR) END AS current_stage_date,
  CASE WHEN CAST(hired AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(hired AS VARCHAR) END AS hired,
  CASE WHEN CAST(rejected AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(rejected AS VARCHAR) END AS rejected,
  CASE WHEN CAST(withdrawn AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(withdrawn AS VARCHAR) END AS withdrawn
FROM ats_applications

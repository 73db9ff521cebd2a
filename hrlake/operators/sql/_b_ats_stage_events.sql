-- Bronze ats_stage_events: every column as text, exact '', 'nan', 'None' as NULL.
SELECT
  CASE WHEN CAST(event_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(event_id AS VARCHAR) END AS event_id,
  CASE WHEN CAST(application_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(application_id AS VARCHAR) END AS application_id,
  CASE WHEN CAST(from_stage AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(from_stage AS VARCHAR) END AS from_stage,
  CASE WHEN CAST(to_stage AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(to_stage AS VARCHAR) END AS to_stage,
  CASE WHEN CAST(event_date AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(event_date AS VARCHAR) END AS event_date,
  CASE WHEN CAST(event_type AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(event_type AS VARCHAR) END AS event_type,
  CASE WHEN CAST(rejection_reason AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(rejection_reason AS VARCHAR) END AS rejection_reason,
  CASE WHEN CAST(interviewer_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(interviewer_id AS VARCHAR) END AS interviewer_id,
  CASE WHEN CAST(notes AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(notes AS VARCHAR) END AS notes
FROM ats_stage_events

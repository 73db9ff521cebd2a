-- Bronze ats_candidates: every column as text, exact '', 'nan', 'None' as NULL.
SELECT
  CASE WHEN CAST(candidate_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(candidate_id AS VARCHAR) END AS candidate_id,
  CASE WHEN CAST(first_name AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(first_name AS VARCHAR) END AS first_name,
  CASE WHEN CAST(last_name AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(last_name AS VARCHAR) END AS last_name,
  CASE WHEN CAST(email AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(email AS VARCHAR) END AS email,
  CASE WHEN CAST(phone AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(phone AS VARCHAR) END AS phone,
  CASE WHEN CAST(location_city AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(location_city AS VARCHAR) END AS location_city,
  CASE WHEN CAST(location_country AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(location_country AS VARCHAR) END AS location_country,
  CASE WHEN CAST(current_company AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(current_company AS VARCHAR) END AS current_company,
  CASE WHEN CAST(current_title AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(current_title AS VARCHAR) END AS current_title,
  CASE WHEN CAST(linkedin_url AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(linkedin_url AS VARCHAR) END AS linkedin_url,
  CASE WHEN CAST(created_date AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(created_date AS VARCHAR) END AS created_date
FROM ats_candidates

-- Bronze hr_employees: every column as text, exact '', 'nan', 'None' as NULL.
SELECT
  CASE WHEN CAST(employee_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(employee_id AS VARCHAR) END AS employee_id,
  CASE WHEN CAST(first_name AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(first_name AS VARCHAR) END AS first_name,
  CASE WHEN CAST(last_name AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(last_name AS VARCHAR) END AS last_name,
  CASE WHEN CAST(email AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(email AS VARCHAR) END AS email,
  CASE WHEN CAST(department AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(department AS VARCHAR) END AS department,
  CASE WHEN CAST(sub_department AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(sub_department AS VARCHAR) END AS sub_department,
  CASE WHEN CAST(job_title AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(job_title AS VARCHAR) END AS job_title,
  CASE WHEN CAST(job_level AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(job_level AS VARCHAR) END AS job_level,
  CASE WHEN CAST(employment_type AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(employment_type AS VARCHAR) END AS employment_type,
  CASE WHEN CAST(hire_date AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(hire_date AS VARCHAR) END AS hire_date,
  CASE WHEN CAST(start_date AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(start_date AS VARCHAR) END AS start_date,
  CASE WHEN CAST(manager_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(manager_id AS VARCHAR) END AS manager_id,
  CASE WHEN CAST(location_city AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(location_city AS VARCHAR) END AS location_city,
  CASE WHEN CAST(location_country AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(location_country AS VARCHAR) END AS location_country,
  CASE WHEN CAST(salary_amount AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(salary_amount AS VARCHAR) END AS salary_amount,
  CASE WHEN CAST(salary_currency AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(salary_currency AS VARCHAR) END AS salary_currency,
  CASE WHEN CAST(salary_type AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(salary_type AS VARCHAR) END AS salary_type,
  CASE WHEN CAST(gender AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(gender AS VARCHAR) END AS gender,
  CASE WHEN CAST(nationality AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(nationality AS VARCHAR) END AS nationality,
  CASE WHEN CAST(status AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(status AS VARCHAR) END AS status,
  CASE WHEN CAST(termination_date AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(termination_date AS VARCHAR) END AS termination_date,
  CASE WHEN CAST(termination_reason AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(termination_reason AS VARCHAR) END AS termination_reason,
  CASE WHEN CAST(ats_candidate_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(ats_candidate_id AS VARCHAR) END AS ats_candidate_id
FROM hr_employees

SELECT
  employee_id, first_name, last_name, lower(trim(email)) AS email,
  department, CASE lower(trim(department)) WHEN 'engineering' THEN 'Technology' WHEN 'analytics' THEN 'Data and Analytics' WHEN 'growth' THEN 'Commercial' WHEN 'hr' THEN 'People' WHEN 'legal' THEN 'Legal and Compliance' WHEN 'product' THEN 'Product' WHEN 'finance' THEN 'Finance' WHEN 'operations' THEN 'Operations' ELSE trim(department) END AS department_canonical,
  sub_department, job_title, job_level, employment_type,
  CASE WHEN regexp_matches(hire_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$') THEN CAST(try_strptime(regexp_extract(hire_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END AS hire_date,
  CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$') THEN CAST(try_strptime(regexp_extract(start_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END AS start_date,
  manager_id,
  CASE WHEN coalesce(lower(trim(location_city)) IN ('remote', 'remote - europe', 'remote-europe'), false) THEN NULL ELSE location_city END AS location_city,
  CASE WHEN coalesce(lower(trim(location_city)) IN ('remote', 'remote - europe', 'remote-europe'), false) THEN location_country
       ELSE coalesce(location_country, CASE lower(trim(location_city)) WHEN 'vilnius' THEN 'Lithuania' WHEN 'kaunas' THEN 'Lithuania' WHEN 'warsaw' THEN 'Poland' WHEN 'krakow' THEN 'Poland' WHEN 'berlin' THEN 'Germany' WHEN 'amsterdam' THEN 'Netherlands' WHEN 'london' THEN 'United Kingdom' WHEN 'tallinn' THEN 'Estonia' WHEN 'riga' THEN 'Latvia' WHEN 'kyiv' THEN 'Ukraine' ELSE NULL END, 'LOCATION_UNKNOWN') END AS location_country,
  coalesce(lower(trim(location_city)) IN ('remote', 'remote - europe', 'remote-europe'), false) AS is_remote,
  CASE WHEN coalesce(lower(trim(salary_type)) = 'monthly', false) OR coalesce(lower(trim(salary_type)) = 'annual' AND lower(trim(employment_type)) = 'full_time' AND (CASE WHEN regexp_matches(trim(salary_amount), '^-?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(trim(salary_amount) AS DECIMAL(12,2)) END) < 10000, false) THEN TRY_CAST((CASE WHEN regexp_matches(trim(salary_amount), '^-?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(trim(salary_amount) AS DECIMAL(12,2)) END) * 12 AS DECIMAL(12,2)) ELSE CASE WHEN regexp_matches(trim(salary_amount), '^-?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(trim(salary_amount) AS DECIMAL(12,2)) END END AS salary_amount,
  salary_currency,
  'annual' AS salary_type,
  CASE WHEN coalesce(lower(trim(salary_type)) = 'monthly', false) THEN 'MONTHLY_CONVERTED' WHEN coalesce(lower(trim(salary_type)) = 'annual' AND lower(trim(employment_type)) = 'full_time' AND (CASE WHEN regexp_matches(trim(salary_amount), '^-?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(trim(salary_amount) AS DECIMAL(12,2)) END) < 10000, false) THEN 'PROBABLE_MONTHLY_CONVERTED' ELSE '' END AS salary_dq_flag,
  gender, nationality, status,
  CASE WHEN regexp_matches(termination_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$') THEN CAST(try_strptime(regexp_extract(termination_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END AS termination_date,
  CASE WHEN coalesce(lower(trim(status)) = 'terminated', false) AND termination_reason IS NULL THEN 'unknown'
       ELSE termination_reason END AS termination_reason,
  ats_candidate_id,
  coalesce((CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$') THEN CAST(try_strptime(regexp_extract(start_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END) < DATE '2024-01-01' AND ats_candidate_id IS NULL, false) AS pre_ats
FROM _b_hr_employees

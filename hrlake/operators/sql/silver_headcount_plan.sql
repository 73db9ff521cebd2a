SELECT
  plan_id, department, quarter,
  CAST(trunc(TRY_CAST(headcount_approved AS DECIMAL(10,1))) AS INTEGER) AS headcount_approved,
  CAST(trunc(TRY_CAST(headcount_actual AS DECIMAL(10,1))) AS INTEGER) AS headcount_actual,
  notes,
  CASE lower(trim(department)) WHEN 'engineering & product' THEN 'Technology / Product' WHEN 'hr & legal' THEN 'People / Legal and Compliance' WHEN 'analytics' THEN 'Data and Analytics' WHEN 'sales & marketing' THEN 'Commercial' WHEN 'finance' THEN 'Finance' WHEN 'operations' THEN 'Operations' ELSE trim(department) END AS department_canonical,
  CASE WHEN lower(trim(department)) = 'engineering & product' AND quarter = 'Q2_2024' THEN 7 ELSE 0 END AS headcount_emergency_approved,
  CAST(trunc(TRY_CAST(headcount_approved AS DECIMAL(10,1))) AS INTEGER) + CASE WHEN lower(trim(department)) = 'engineering & product' AND quarter = 'Q2_2024' THEN 7 ELSE 0 END AS headcount_total_approved,
  CASE WHEN CAST(trunc(TRY_CAST(headcount_approved AS DECIMAL(10,1))) AS INTEGER) IS NULL THEN 'PLAN_NOT_SUBMITTED' ELSE '' END AS dq_plan_flag
FROM _b_fin_headcount_plan

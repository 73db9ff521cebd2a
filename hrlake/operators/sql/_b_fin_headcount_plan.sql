-- Bronze fin_headcount_plan: every column as text, exact '', 'nan', 'None' as NULL.
SELECT
  CASE WHEN CAST(plan_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(plan_id AS VARCHAR) END AS plan_id,
  CASE WHEN CAST(department AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(department AS VARCHAR) END AS department,
  CASE WHEN CAST(quarter AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(quarter AS VARCHAR) END AS quarter,
  CASE WHEN CAST(headcount_approved AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(headcount_approved AS VARCHAR) END AS headcount_approved,
  CASE WHEN CAST(headcount_actual AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(headcount_actual AS VARCHAR) END AS headcount_actual,
  CASE WHEN CAST(notes AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(notes AS VARCHAR) END AS notes
FROM fin_headcount_plan

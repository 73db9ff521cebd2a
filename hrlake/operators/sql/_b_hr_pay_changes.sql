-- Bronze hr_pay_changes: every column as text, exact '', 'nan', 'None' as NULL.
SELECT
  CASE WHEN CAST(change_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(change_id AS VARCHAR) END AS change_id,
  CASE WHEN CAST(employee_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(employee_id AS VARCHAR) END AS employee_id,
  CASE WHEN CAST(change_date AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(change_date AS VARCHAR) END AS change_date,
  CASE WHEN CAST(old_salary AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(old_salary AS VARCHAR) END AS old_salary,
  CASE WHEN CAST(new_salary AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(new_salary AS VARCHAR) END AS new_salary,
  CASE WHEN CAST(change_reason AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(change_reason AS VARCHAR) END AS change_reason
FROM hr_pay_changes

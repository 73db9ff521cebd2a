SELECT lower(trim(p.change_reason)) AS change_reason, e.department_canonical AS department,
  count(*) AS changes,
  count(*) FILTER (WHERE p.old_salary IS NOT NULL AND p.new_salary IS NOT NULL) AS priced_changes,
  avg(CAST(p.new_salary AS DOUBLE) - CAST(p.old_salary AS DOUBLE))
    FILTER (WHERE p.old_salary IS NOT NULL AND p.new_salary IS NOT NULL) AS avg_raise,
  avg((CAST(p.new_salary AS DOUBLE) - CAST(p.old_salary AS DOUBLE)) / CAST(p.old_salary AS DOUBLE) * 100)
    FILTER (WHERE p.old_salary > 0 AND p.new_salary IS NOT NULL) AS avg_raise_pct
FROM silver_pay_changes p LEFT JOIN silver_employees e ON e.employee_id = p.employee_id
GROUP BY 1, 2

WITH d AS (
  SELECT department AS department_hris, CASE lower(trim(department)) WHEN 'engineering' THEN 'Technology' WHEN 'analytics' THEN 'Data and Analytics' WHEN 'growth' THEN 'Commercial' WHEN 'hr' THEN 'People' WHEN 'legal' THEN 'Legal and Compliance' WHEN 'product' THEN 'Product' WHEN 'finance' THEN 'Finance' WHEN 'operations' THEN 'Operations' ELSE trim(department) END AS department, current_headcount
  FROM active_headcount WHERE NOT is_total
),
v AS (SELECT department, avg_monthly_hires AS h, avg_monthly_attrition AS a FROM hiring_velocity WHERE NOT is_company),
q AS (SELECT CASE replace(lower(trim(department)), '&', 'and') WHEN 'technology' THEN 'Technology' WHEN 'product' THEN 'Product' WHEN 'data and analytics' THEN 'Data and Analytics' WHEN 'commercial' THEN 'Commercial' WHEN 'finance' THEN 'Finance' WHEN 'operations' THEN 'Operations' WHEN 'people' THEN 'People' WHEN 'legal and compliance' THEN 'Legal and Compliance' ELSE trim(department) END AS department, sum(open_headcount) AS open_heads FROM open_requisitions GROUP BY 1)
SELECT d.department_hris, d.department, d.current_headcount,
  round_even(coalesce(v.h, 0), 1) AS avg_monthly_hires,
  round_even(coalesce(v.a, 0), 1) AS avg_monthly_attrition,
  round_even(coalesce(v.h, 0) - coalesce(v.a, 0), 1) AS net_monthly_growth,
  CAST(coalesce(q.open_heads, 0) AS BIGINT) AS open_requisitions,
  CAST(round_even(d.current_headcount + (coalesce(v.h, 0) - coalesce(v.a, 0)) * 7, 0) AS BIGINT) AS projected_year_end,
  CAST(round_even(d.current_headcount + (coalesce(v.h, 0) - coalesce(v.a, 0)) * 7, 0) AS BIGINT) - d.current_headcount AS change
FROM d LEFT JOIN v ON v.department = d.department LEFT JOIN q ON q.department = d.department

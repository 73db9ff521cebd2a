WITH h AS (SELECT CASE replace(lower(trim(department)), '&', 'and') WHEN 'technology' THEN 'Technology' WHEN 'product' THEN 'Product' WHEN 'data and analytics' THEN 'Data and Analytics' WHEN 'commercial' THEN 'Commercial' WHEN 'finance' THEN 'Finance' WHEN 'operations' THEN 'Operations' WHEN 'people' THEN 'People' WHEN 'legal and compliance' THEN 'Legal and Compliance' ELSE trim(department) END AS department, sum(hires) AS n FROM monthly_hires GROUP BY 1),
x AS (
  SELECT CASE lower(trim(department)) WHEN 'engineering' THEN 'Technology' WHEN 'analytics' THEN 'Data and Analytics' WHEN 'growth' THEN 'Commercial' WHEN 'hr' THEN 'People' WHEN 'legal' THEN 'Legal and Compliance' WHEN 'product' THEN 'Product' WHEN 'finance' THEN 'Finance' WHEN 'operations' THEN 'Operations' ELSE trim(department) END AS department, sum(terminations) AS n FROM monthly_attrition GROUP BY 1
),
company AS (
  SELECT coalesce((SELECT avg(n) FROM (SELECT month, sum(hires) AS n FROM monthly_hires GROUP BY month)), 0) AS hires,
         coalesce((SELECT avg(n) FROM (SELECT month, sum(terminations) AS n FROM monthly_attrition GROUP BY month)), 0) AS exits
)
SELECT CAST(NULL AS VARCHAR) AS department, true AS is_company, CAST(hires AS DOUBLE) AS avg_monthly_hires,
  CAST(exits AS DOUBLE) AS avg_monthly_attrition, CAST(hires - exits AS DOUBLE) AS net_monthly_growth
FROM company
UNION ALL
SELECT coalesce(h.department, x.department), false,
  coalesce(h.n, 0) / 6.0, coalesce(x.n, 0) / 6.0, coalesce(h.n, 0) / 6.0 - coalesce(x.n, 0) / 6.0
FROM h FULL JOIN x ON h.department IS NOT DISTINCT FROM x.department

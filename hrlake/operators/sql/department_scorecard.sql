SELECT d.department,
  coalesce(a.apps, 0) AS total_applications,
  coalesce(a.hires, 0) AS total_hires,
  CASE WHEN coalesce(a.apps, 0) > 0 THEN CAST(a.hires AS DOUBLE) * 100 / a.apps END AS conversion_rate_pct,
  a.avg_days AS avg_days_to_hire,
  coalesce(o.offers, 0) AS total_offers,
  CASE WHEN coalesce(o.offers, 0) > 0 THEN CAST(o.accepted AS DOUBLE) * 100 / o.offers END AS acceptance_rate_pct,
  coalesce(e.active, 0) AS active_employees,
  coalesce(e.terminated, 0) AS terminated_employees,
  CASE WHEN coalesce(e.staff, 0) > 0 THEN CAST(e.terminated AS DOUBLE) * 100 / e.staff END AS attrition_rate_pct
FROM (VALUES ('Commercial'), ('Data and Analytics'), ('Finance'), ('Legal and Compliance'), ('Operations'), ('People'), ('Product'), ('Technology')) d(department)
LEFT JOIN (
  SELECT department, count(*) AS apps, count(*) FILTER (WHERE hired) AS hires,
    avg(days_to_hire) FILTER (WHERE hired AND days_to_hire > 0 AND days_to_hire < 365) AS avg_days
  FROM fact_applications GROUP BY department
) a ON a.department = d.department
LEFT JOIN (
  SELECT department, count(*) AS offers, count(*) FILTER (WHERE is_accepted) AS accepted
  FROM fact_offers GROUP BY department
) o ON o.department = d.department
LEFT JOIN (
  SELECT department_canonical, count(*) AS staff,
    count(*) FILTER (WHERE lower(trim(status)) = 'active') AS active,
    count(*) FILTER (WHERE lower(trim(status)) = 'terminated') AS terminated
  FROM silver_employees GROUP BY department_canonical
) e ON e.department_canonical = d.department

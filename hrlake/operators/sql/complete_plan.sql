SELECT plan_id, department, quarter, headcount_approved, headcount_actual, false AS is_added, notes AS note
FROM silver_headcount_plan
UNION ALL
SELECT NULL, f.department, q.quarter, NULL, NULL, true, 'ROW_MISSING_FROM_PLAN'
FROM (VALUES ('Engineering & Product'), ('Analytics'), ('Sales & Marketing'), ('Finance'), ('HR & Legal'), ('Operations')) f(department)
CROSS JOIN (SELECT DISTINCT quarter FROM silver_headcount_plan WHERE quarter IS NOT NULL) q
WHERE NOT EXISTS (
  SELECT 1 FROM silver_headcount_plan p WHERE lower(trim(p.department)) = lower(f.department) AND p.quarter = q.quarter
)

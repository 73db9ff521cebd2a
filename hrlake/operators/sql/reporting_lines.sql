WITH RECURSIVE nodes AS (
  SELECT employee_id, min(manager_id) AS manager_id FROM silver_employees WHERE employee_id IS NOT NULL GROUP BY employee_id
),
walk(start_id, cur, manager_id, steps, path, revisit) AS (
  SELECT employee_id, employee_id, manager_id, 0, [employee_id], false FROM nodes
  UNION ALL
  SELECT w.start_id, n.employee_id, n.manager_id, w.steps + 1, list_append(w.path, n.employee_id),
         list_contains(w.path, n.employee_id)
  FROM walk w JOIN nodes n ON n.employee_id = w.manager_id
  WHERE NOT w.revisit
),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY start_id ORDER BY steps DESC) AS rn FROM walk) WHERE rn = 1
),
status AS (
  SELECT start_id AS employee_id,
    CASE WHEN revisit THEN 'cycle' WHEN manager_id IS NULL THEN 'ok' ELSE 'broken' END AS chain_status,
    CASE WHEN NOT revisit AND manager_id IS NULL THEN cur END AS top_manager_id,
    CASE WHEN NOT revisit AND manager_id IS NULL THEN steps END AS depth
  FROM last
),
reports AS (
  SELECT cur AS employee_id, count(DISTINCT start_id) AS total_reports FROM walk
  WHERE cur <> start_id GROUP BY cur
),
direct AS (SELECT manager_id AS employee_id, count(*) AS direct_reports FROM nodes WHERE manager_id IS NOT NULL GROUP BY 1)
SELECT n.employee_id, n.manager_id, s.top_manager_id, CAST(s.depth AS INTEGER) AS depth, s.chain_status,
  coalesce(d.direct_reports, 0) AS direct_reports, coalesce(r.total_reports, 0) AS total_reports
FROM nodes n JOIN status s ON s.employee_id = n.employee_id
LEFT JOIN direct d ON d.employee_id = n.employee_id
LEFT JOIN reports r ON r.employee_id = n.employee_id

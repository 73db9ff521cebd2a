WITH s AS (
  SELECT department_canonical AS department, coalesce(lower(trim(status)) = 'terminated', false) AS gone, start_date,
    CASE WHEN coalesce(lower(trim(status)) = 'terminated', false) THEN termination_date ELSE DATE '2025-07-01' END AS until
  FROM silver_employees
),
t AS (SELECT department, gone, datediff('month', start_date, until) AS tenure FROM s WHERE datediff('month', start_date, until) >= 0),
g AS (SELECT department, false AS is_company, gone, tenure FROM t UNION ALL SELECT NULL, true, gone, tenure FROM t),
m AS (SELECT department, is_company, unnest(generate_series(0, max(tenure))) AS tenure_month FROM g GROUP BY 1, 2),
c AS (
  SELECT m.*, count(*) FILTER (g.tenure >= m.tenure_month) AS at_risk, count(*) FILTER (g.gone AND g.tenure = m.tenure_month) AS leavers
  FROM m JOIN g ON g.department IS NOT DISTINCT FROM m.department AND g.is_company = m.is_company GROUP BY ALL
)
SELECT department, is_company, CAST(tenure_month AS INTEGER) AS tenure_month, at_risk, leavers,
  product(1 - leavers / at_risk) OVER (PARTITION BY department, is_company ORDER BY tenure_month) AS retained
FROM c

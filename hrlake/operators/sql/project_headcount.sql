WITH s AS (SELECT * FROM (VALUES ('Base case', 1.0, 1.0), ('Optimistic', 1.2, 0.9), ('Pessimistic', 0.85, 1.2)) t(scenario, h, a)),
m AS (SELECT * FROM (VALUES (1, DATE '2025-06-01'), (2, DATE '2025-07-01'), (3, DATE '2025-08-01'), (4, DATE '2025-09-01'), (5, DATE '2025-10-01'), (6, DATE '2025-11-01'), (7, DATE '2025-12-01')) t(k, month)),
base AS (
  SELECT (SELECT current_headcount FROM active_headcount WHERE is_total) AS start,
         (SELECT avg_monthly_hires FROM hiring_velocity WHERE is_company) AS hires,
         (SELECT avg_monthly_attrition FROM hiring_velocity WHERE is_company) AS exits
),
g AS (
  SELECT s.scenario, m.month, m.k, CAST(s.h AS DOUBLE) AS h, CAST(s.a AS DOUBLE) AS a, base.*
  FROM s, m, base
)
SELECT scenario, month, strftime(month, '%b %Y') AS month_label,
  CAST(round_even(start + (k - 1) * (hires * h - exits * a), 0) AS BIGINT) AS opening_hc,
  round_even(hires * h, 1) AS projected_hires,
  round_even(exits * a, 1) AS projected_attrition,
  CAST(round_even(start + k * (hires * h - exits * a), 0) AS BIGINT) AS closing_hc,
  CAST(round_even(500.0 - (start + k * (hires * h - exits * a)), 0) AS BIGINT) AS gap_to_target,
  round_even((start + k * (hires * h - exits * a)) / 500.0 * 100, 1) AS pct_of_target
FROM g

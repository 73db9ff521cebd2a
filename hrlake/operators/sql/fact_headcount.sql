SELECT
  plan_id, department AS finance_department, department_canonical, quarter, headcount_approved,
  headcount_emergency_approved, headcount_total_approved, headcount_actual, dq_plan_flag,
  headcount_actual - headcount_total_approved AS headcount_variance,
  CASE WHEN headcount_total_approved > 0 AND headcount_actual IS NOT NULL
       THEN CAST(headcount_actual - headcount_total_approved AS DOUBLE) / headcount_total_approved * 100 END AS headcount_variance_pct,
  CASE WHEN regexp_matches(quarter, '^Q[1-4]_[0-9]{4}$') THEN make_date(CAST(substr(quarter, 4) AS INTEGER), (CAST(substr(quarter, 2, 1) AS INTEGER) - 1) * 3 + 1, 1) END AS quarter_start_date,
  CASE WHEN CASE WHEN regexp_matches(quarter, '^Q[1-4]_[0-9]{4}$') THEN make_date(CAST(substr(quarter, 4) AS INTEGER), (CAST(substr(quarter, 2, 1) AS INTEGER) - 1) * 3 + 1, 1) END BETWEEN DATE '2023-01-01' AND DATE '2026-12-31' THEN CAST(strftime(CASE WHEN regexp_matches(quarter, '^Q[1-4]_[0-9]{4}$') THEN make_date(CAST(substr(quarter, 4) AS INTEGER), (CAST(substr(quarter, 2, 1) AS INTEGER) - 1) * 3 + 1, 1) END, '%Y%m%d') AS INTEGER) END AS quarter_date_key
FROM silver_headcount_plan

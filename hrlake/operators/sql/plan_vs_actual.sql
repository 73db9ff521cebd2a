SELECT plan_id, finance_department, quarter, headcount_total_approved, headcount_actual, headcount_variance,
  CAST(round(CAST(headcount_variance_pct AS DECIMAL(38,12)), 1) AS DOUBLE) AS variance_pct, headcount_emergency_approved, dq_plan_flag
FROM fact_headcount WHERE headcount_total_approved IS NOT NULL

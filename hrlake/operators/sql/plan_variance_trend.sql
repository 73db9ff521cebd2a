SELECT quarter,
  CAST(sum(headcount_total_approved) AS BIGINT) AS total_approved,
  CAST(sum(headcount_actual) AS BIGINT) AS total_actual,
  CAST(sum(headcount_variance) AS BIGINT) AS total_variance,
  CASE WHEN sum(headcount_total_approved) <> 0 AND sum(headcount_variance) IS NOT NULL
       THEN CAST(round(CAST(CAST(sum(headcount_variance) AS DOUBLE) * 100 / sum(headcount_total_approved) AS DECIMAL(38,12)), 1) AS DOUBLE) END AS overall_variance_pct,
  count(*) FILTER (WHERE headcount_variance > 0) AS depts_above_plan,
  count(*) FILTER (WHERE headcount_variance < 0) AS depts_below_plan,
  count(*) FILTER (WHERE headcount_variance = 0) AS depts_on_plan
FROM fact_headcount WHERE headcount_total_approved IS NOT NULL
GROUP BY quarter

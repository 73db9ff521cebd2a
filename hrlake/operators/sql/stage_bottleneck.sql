SELECT department, count(*) AS assessments,
  CAST(round(CAST(avg(days_in_stage) AS DECIMAL(38,12)), 1) AS DOUBLE) AS avg_days,
  CAST(min(days_in_stage) AS DOUBLE) AS min_days, CAST(max(days_in_stage) AS DOUBLE) AS max_days,
  CAST(round(CAST(stddev_samp(days_in_stage) AS DECIMAL(38,12)), 1) AS DOUBLE) AS stdev_days,
  count(*) FILTER (WHERE days_in_stage > 7) AS over_7_days,
  CAST(round(CAST(CAST(count(*) FILTER (WHERE days_in_stage > 7) AS DOUBLE) * 100 / count(*) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_over_7_days
FROM fact_stage_events
WHERE to_stage = 'Technical Assessment' AND days_in_stage IS NOT NULL AND days_in_stage >= 0 AND days_in_stage < 60 AND dq_date_sequence_flag = ''
GROUP BY department

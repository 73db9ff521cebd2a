SELECT department, count(*) AS total_hires,
  CAST(round(CAST(avg(days_to_hire) AS DECIMAL(38,12)), 0) AS DOUBLE) AS avg_days_to_hire,
  CAST(min(days_to_hire) AS DOUBLE) AS min_days, CAST(max(days_to_hire) AS DOUBLE) AS max_days,
  CAST(round(CAST(stddev_samp(days_to_hire) AS DECIMAL(38,12)), 0) AS DOUBLE) AS stdev_days,
  count(*) FILTER (WHERE days_to_hire > 60) AS hires_over_60_days,
  CAST(round(CAST(CAST(count(*) FILTER (WHERE days_to_hire > 60) AS DOUBLE) * 100 / count(*) AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_over_60_days
FROM fact_applications WHERE hired AND days_to_hire > 0 AND days_to_hire < 365
GROUP BY department

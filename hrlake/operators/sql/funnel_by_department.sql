SELECT department, count(*) AS total_applications,
  count(*) FILTER (WHERE hired) AS total_hires,
  count(*) FILTER (WHERE rejected) AS total_rejected,
  count(*) FILTER (WHERE withdrawn) AS total_withdrawn,
  CAST(count(*) FILTER (WHERE hired) AS DOUBLE) * 100 / count(*) AS conversion_rate_pct,
  CAST(sum(days_to_hire) FILTER (WHERE hired AND days_to_hire > 0 AND days_to_hire < 365) // count(days_to_hire) FILTER (WHERE hired AND days_to_hire > 0 AND days_to_hire < 365) AS INTEGER) AS avg_days_to_hire,
  avg(avg_performance_rating) FILTER (WHERE hired) AS avg_quality_of_hire,
  count(DISTINCT job_title) AS distinct_roles_hired
FROM fact_applications GROUP BY department

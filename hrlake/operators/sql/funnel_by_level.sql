SELECT job_level, count(*) AS total_applications,
  count(*) FILTER (WHERE hired) AS total_hires,
  CAST(count(*) FILTER (WHERE hired) AS DOUBLE) * 100 / count(*) AS conversion_rate_pct,
  CAST(sum(days_to_hire) FILTER (WHERE hired AND days_to_hire > 0 AND days_to_hire < 365) // count(days_to_hire) FILTER (WHERE hired AND days_to_hire > 0 AND days_to_hire < 365) AS INTEGER) AS avg_days_to_hire,
  avg(avg_performance_rating) FILTER (WHERE hired) AS avg_quality_of_hire
FROM fact_applications WHERE job_level IS NOT NULL GROUP BY job_level

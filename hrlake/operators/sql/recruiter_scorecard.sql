SELECT recruiter_id, total_hires, departments_covered, avg_days_to_hire, min_days, max_days, stdev_days,
  avg_quality_of_hire,
  CAST(round(CAST(CAST(total_hires AS DOUBLE) * 100 / sum(total_hires) OVER () AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_of_total_hires
FROM (
  SELECT recruiter_id, count(*) AS total_hires, count(DISTINCT department) AS departments_covered,
    CAST(round(CAST(avg(days_to_hire) AS DECIMAL(38,12)), 0) AS DOUBLE) AS avg_days_to_hire,
    CAST(min(days_to_hire) AS DOUBLE) AS min_days, CAST(max(days_to_hire) AS DOUBLE) AS max_days,
    CAST(round(CAST(stddev_samp(days_to_hire) AS DECIMAL(38,12)), 0) AS DOUBLE) AS stdev_days,
    CAST(round(CAST(avg(avg_performance_rating) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_quality_of_hire
  FROM fact_applications WHERE hired AND days_to_hire > 0 AND days_to_hire < 365 AND recruiter_id IS NOT NULL
  GROUP BY recruiter_id HAVING count(*) >= 5
)

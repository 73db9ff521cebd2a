SELECT source_name, source_category, total_applications,
  CAST(total_applications AS DOUBLE) * 100 / sum(total_applications) OVER () AS pct_of_applications,
  total_hires,
  CASE WHEN sum(total_hires) OVER () > 0 THEN CAST(total_hires AS DOUBLE) * 100 / sum(total_hires) OVER () END AS pct_of_hires,
  conversion_rate_pct, avg_days_to_hire, avg_quality_of_hire
FROM (SELECT source_name, source_category, count(*) AS total_applications,
  count(*) FILTER (WHERE hired) AS total_hires,
  CAST(count(*) FILTER (WHERE hired) AS DOUBLE) * 100 / count(*) AS conversion_rate_pct,
  CAST(sum(days_to_hire) FILTER (WHERE hired AND days_to_hire > 0 AND days_to_hire < 365) // count(days_to_hire) FILTER (WHERE hired AND days_to_hire > 0 AND days_to_hire < 365) AS INTEGER) AS avg_days_to_hire,
  avg(avg_performance_rating) FILTER (WHERE hired) AS avg_quality_of_hire FROM fact_applications WHERE source_name IS NOT NULL GROUP BY 1, 2)

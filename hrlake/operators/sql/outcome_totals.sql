SELECT true AS is_total, CAST(NULL AS VARCHAR) AS source_name, CAST(NULL AS VARCHAR) AS source_category, count(*) AS total_applications, count(*) FILTER (WHERE hired) AS total_hired,
  count(*) FILTER (WHERE rejected) AS total_rejected, count(*) FILTER (WHERE withdrawn) AS total_withdrawn,
  CAST(sum(days_to_hire) FILTER (WHERE hired) // count(days_to_hire) FILTER (WHERE hired) AS INTEGER) AS avg_days_to_hire,
  CAST(sum(days_to_offer) FILTER (WHERE hired) // count(days_to_offer) FILTER (WHERE hired) AS INTEGER) AS avg_days_to_offer,
  avg(avg_performance_rating) FILTER (WHERE hired) AS avg_quality_of_hire,
  CAST(count(*) FILTER (WHERE hired) AS DOUBLE) * 100 / count(*) AS conversion_rate_pct
FROM fact_applications
UNION ALL
SELECT false, source_name, source_category, count(*) AS total_applications, count(*) FILTER (WHERE hired) AS total_hired,
  count(*) FILTER (WHERE rejected) AS total_rejected, count(*) FILTER (WHERE withdrawn) AS total_withdrawn,
  CAST(sum(days_to_hire) FILTER (WHERE hired) // count(days_to_hire) FILTER (WHERE hired) AS INTEGER) AS avg_days_to_hire,
  CAST(sum(days_to_offer) FILTER (WHERE hired) // count(days_to_offer) FILTER (WHERE hired) AS INTEGER) AS avg_days_to_offer,
  avg(avg_performance_rating) FILTER (WHERE hired) AS avg_quality_of_hire,
  CAST(count(*) FILTER (WHERE hired) AS DOUBLE) * 100 / count(*) AS conversion_rate_pct
FROM fact_applications GROUP BY source_name, source_category

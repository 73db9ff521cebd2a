SELECT department, count(*) AS total_offers,
  count(*) FILTER (WHERE is_accepted) AS offers_accepted,
  CAST(round(CAST(CAST(count(*) FILTER (WHERE is_accepted) AS DOUBLE) * 100 / count(*) AS DECIMAL(38,12)), 1) AS DOUBLE) AS acceptance_rate_pct,
  CAST(round(avg(offer_amount) FILTER (WHERE is_accepted), 0) AS DOUBLE) AS avg_accepted_amount,
  CAST(round(avg(offer_amount) FILTER (WHERE lower(trim(offer_status)) = 'declined'), 0) AS DOUBLE) AS avg_declined_amount,
  CAST(round(avg(offer_amount) FILTER (WHERE is_accepted) - avg(offer_amount) FILTER (WHERE lower(trim(offer_status)) = 'declined'), 0) AS DOUBLE) AS accepted_vs_declined_gap,
  count(*) FILTER (WHERE lower(trim(offer_status)) = 'declined') AS declines,
  count(*) FILTER (WHERE lower(trim(offer_status)) = 'expired') AS expired
FROM fact_offers WHERE department IS NOT NULL
GROUP BY department HAVING count(*) >= 3

SELECT tenure_band, count(*) AS terminations,
  CAST(round(CAST(CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_of_terminations,
  count(*) FILTER (WHERE lower(trim(termination_reason)) = 'voluntary_resignation') AS voluntary,
  count(*) FILTER (WHERE lower(trim(termination_reason)) IN ('involuntary_performance', 'involuntary_restructuring')) AS involuntary,
  CAST(round(CAST(avg(CAST(tenure AS DOUBLE)) AS DECIMAL(38,12)), 1) AS DOUBLE) AS avg_tenure_months
FROM (
  SELECT *, ((year(termination_date) - year(start_date)) * 12 + month(termination_date) - month(start_date)) AS tenure,
    CASE WHEN ((year(termination_date) - year(start_date)) * 12 + month(termination_date) - month(start_date)) <= 6 THEN '0-6 months' WHEN ((year(termination_date) - year(start_date)) * 12 + month(termination_date) - month(start_date)) <= 12 THEN '7-12 months' WHEN ((year(termination_date) - year(start_date)) * 12 + month(termination_date) - month(start_date)) <= 24 THEN '13-24 months'
         ELSE '25+ months' END AS tenure_band
  FROM silver_employees
  WHERE lower(trim(status)) = 'terminated' AND termination_reason IS NOT NULL AND lower(trim(termination_reason)) <> 'unknown'
) GROUP BY tenure_band

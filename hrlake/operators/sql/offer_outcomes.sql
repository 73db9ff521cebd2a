SELECT offer_status, total_offers,
  CAST(round(CAST(CAST(total_offers AS DOUBLE) * 100 / sum(total_offers) OVER () AS DECIMAL(38,12)), 1) AS DOUBLE) AS pct_of_offers,
  avg_offer_amount, min_offer, max_offer
FROM (
  SELECT offer_status, count(*) AS total_offers,
    CAST(round(avg(offer_amount), 0) AS DOUBLE) AS avg_offer_amount,
    CAST(round(min(offer_amount), 0) AS DOUBLE) AS min_offer,
    CAST(round(max(offer_amount), 0) AS DOUBLE) AS max_offer
  FROM fact_offers WHERE offer_amount IS NOT NULL GROUP BY offer_status
)

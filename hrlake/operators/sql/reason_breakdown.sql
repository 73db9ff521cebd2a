WITH r AS (
  SELECT 'rejection' AS reason_kind, rejection_reason AS reason FROM silver_stage_events
  WHERE lower(trim(event_type)) = 'rejected'
  UNION ALL
  SELECT 'decline', decline_reason FROM silver_offers WHERE lower(trim(offer_status)) = 'declined'
)
SELECT reason_kind, reason, count(*) AS reason_count,
  CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER (PARTITION BY reason_kind) AS pct_of_recorded
FROM r WHERE reason IS NOT NULL AND reason <> 'REASON_NOT_RECORDED' GROUP BY reason_kind, reason
UNION ALL
SELECT reason_kind, NULL, count(*) FILTER (WHERE reason IS NULL OR reason = 'REASON_NOT_RECORDED'), NULL
FROM r GROUP BY reason_kind

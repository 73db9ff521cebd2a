WITH e AS (
  SELECT *, lead(event_date) OVER (PARTITION BY application_id ORDER BY event_date, event_id) AS next_event_date
  FROM (SELECT DISTINCT event_id, application_id, to_stage, event_type, event_date FROM silver_stage_events WHERE event_date IS NOT NULL AND application_id IS NOT NULL)
)
SELECT event_id, application_id, event_date AS entered_date, CAST(event_date + 8 AS DATE) AS alert_date, next_event_date
FROM e
WHERE to_stage = 'Technical Assessment' AND coalesce(lower(trim(event_type)), '') NOT IN ('rejected', 'withdrawn')
  AND event_date + 8 <= DATE '2025-07-01' AND (next_event_date IS NULL OR next_event_date >= event_date + 8)

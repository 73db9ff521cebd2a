SELECT interviewer_id, to_stage AS stage, count(*) AS events, count(DISTINCT application_id) AS applications,
  min(event_date) AS first_event_date, max(event_date) AS last_event_date
FROM silver_stage_events WHERE interviewer_id IS NOT NULL
GROUP BY interviewer_id, to_stage

SELECT
  ev.event_id, ev.application_id, ev.from_stage, ev.to_stage, ev.event_date, ev.event_type, ev.rejection_reason,
  ev.dq_date_sequence_flag, ev.dq_stage_skip_flag,
  j.job_key, j.department, j.job_level, j.recruiter_id, j.department_key,
  CASE WHEN ev.event_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31' THEN CAST(strftime(ev.event_date, '%Y%m%d') AS INTEGER) END AS event_date_key,
  CASE WHEN ev.dq_date_sequence_flag = '' AND ev.dq_stage_skip_flag = '' THEN ev.dwell END AS days_in_stage,
  a.hired AS application_hired
FROM (
  SELECT *, CAST(lead(event_date) OVER (PARTITION BY application_id ORDER BY event_date ASC NULLS FIRST, event_id) - event_date AS INTEGER) AS dwell
  FROM silver_stage_events
) ev
LEFT JOIN silver_applications a ON a.application_id = ev.application_id
LEFT JOIN dim_job j ON j.job_key = a.job_id

SELECT s.stage_rank, s.stage, coalesce(c.reached, 0) AS applications_reached,
  CASE WHEN coalesce(c.reached, 0) > 0
       THEN CAST(lead(coalesce(c.reached, 0)) OVER (ORDER BY s.stage_rank) AS DOUBLE) * 100 / c.reached END AS conversion_to_next_pct,
  coalesce(c.dropped, 0) AS dropped_out
FROM (VALUES (0, 'Applied'), (1, 'Resume Screen'), (2, 'Recruiter Screen'), (3, 'Hiring Manager Screen'), (4, 'Technical Assessment'), (5, 'Technical Interview'), (6, 'Final Panel Interview'), (7, 'Reference Check'), (8, 'Offer'), (9, 'Offer Accepted'), (10, 'Hired')) s(stage_rank, stage)
LEFT JOIN (
  SELECT to_stage, count(DISTINCT application_id) AS reached,
    count(DISTINCT application_id) FILTER (WHERE lower(trim(event_type)) IN ('rejected', 'withdrawn')) AS dropped
  FROM silver_stage_events WHERE application_id IS NOT NULL GROUP BY to_stage
) c ON c.to_stage = s.stage

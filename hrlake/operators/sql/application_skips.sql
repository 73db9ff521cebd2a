SELECT application_id, count(*) AS event_count,
  count(*) FILTER (WHERE dq_stage_skip_flag <> '') AS skip_events,
  count(*) FILTER (WHERE dq_stage_skip_flag <> '') > 0 AS has_stage_skip,
  CAST(max((CASE to_stage WHEN 'Applied' THEN 0 WHEN 'Resume Screen' THEN 1 WHEN 'Recruiter Screen' THEN 2 WHEN 'Hiring Manager Screen' THEN 3 WHEN 'Technical Assessment' THEN 4 WHEN 'Technical Interview' THEN 5 WHEN 'Final Panel Interview' THEN 6 WHEN 'Reference Check' THEN 7 WHEN 'Offer' THEN 8 WHEN 'Offer Accepted' THEN 9 WHEN 'Hired' THEN 10 END) - (CASE from_stage WHEN 'Applied' THEN 0 WHEN 'Resume Screen' THEN 1 WHEN 'Recruiter Screen' THEN 2 WHEN 'Hiring Manager Screen' THEN 3 WHEN 'Technical Assessment' THEN 4 WHEN 'Technical Interview' THEN 5 WHEN 'Final Panel Interview' THEN 6 WHEN 'Reference Check' THEN 7 WHEN 'Offer' THEN 8 WHEN 'Offer Accepted' THEN 9 WHEN 'Hired' THEN 10 END)) AS INTEGER) AS max_jump
FROM silver_stage_events WHERE application_id IS NOT NULL GROUP BY application_id

SELECT DISTINCT event_id, application_id, to_stage, event_date, violation FROM (
  SELECT e.event_id, e.application_id, e.to_stage, e.event_date,
    CASE WHEN e.event_date < a.application_date THEN 'BEFORE_APPLICATION'
         WHEN e.event_date < e.prev_max THEN 'BEFORE_EARLIER_STAGE' END AS violation
  FROM (
    SELECT *, max(event_date) OVER (PARTITION BY application_id ORDER BY CASE to_stage WHEN 'Applied' THEN 0 WHEN 'Resume Screen' THEN 1 WHEN 'Recruiter Screen' THEN 2 WHEN 'Hiring Manager Screen' THEN 3 WHEN 'Technical Assessment' THEN 4 WHEN 'Technical Interview' THEN 5 WHEN 'Final Panel Interview' THEN 6 WHEN 'Reference Check' THEN 7 WHEN 'Offer' THEN 8 WHEN 'Offer Accepted' THEN 9 WHEN 'Hired' THEN 10 END, event_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM silver_stage_events
    WHERE event_date IS NOT NULL AND application_id IS NOT NULL AND (CASE to_stage WHEN 'Applied' THEN 0 WHEN 'Resume Screen' THEN 1 WHEN 'Recruiter Screen' THEN 2 WHEN 'Hiring Manager Screen' THEN 3 WHEN 'Technical Assessment' THEN 4 WHEN 'Technical Interview' THEN 5 WHEN 'Final Panel Interview' THEN 6 WHEN 'Reference Check' THEN 7 WHEN 'Offer' THEN 8 WHEN 'Offer Accepted' THEN 9 WHEN 'Hired' THEN 10 END) IS NOT NULL
  ) e
  LEFT JOIN (SELECT application_id, min(application_date) AS application_date FROM silver_applications GROUP BY 1) a
    ON a.application_id = e.application_id
) WHERE violation IS NOT NULL

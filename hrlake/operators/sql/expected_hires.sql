WITH a AS (
  SELECT *, coalesce(hired, false) OR coalesce(rejected, false) OR coalesce(withdrawn, false) AS closed FROM silver_applications
),
r AS (
  SELECT to_stage AS stage, avg(CASE WHEN hired THEN 1.0 ELSE 0.0 END) AS rate
  FROM (SELECT DISTINCT a.application_id, a.hired, e.to_stage FROM a JOIN silver_stage_events e USING (application_id) WHERE a.closed)
  GROUP BY 1
),
-- A current stage is named as the events name theirs.
names AS (SELECT DISTINCT lower(trim(raw.to_stage)) AS spelling, e.to_stage AS stage FROM ats_stage_events raw JOIN silver_stage_events e USING (event_id)),
w AS (
  SELECT j.department, coalesce(n.stage, trim(a.current_stage)) AS stage
  FROM a JOIN silver_jobs j USING (job_id) LEFT JOIN names n ON n.spelling = lower(trim(a.current_stage))
  WHERE NOT a.closed AND j.status = 'open'
)
SELECT o.department, count(w.stage) AS applications_in_progress, coalesce(sum(CASE WHEN w.stage IS NOT NULL THEN coalesce(r.rate, 0) END), 0) AS expected_hires,
  any_value(o.open_headcount) AS open_headcount
FROM open_requisitions o LEFT JOIN w ON w.department IS NOT DISTINCT FROM o.department LEFT JOIN r ON r.stage = w.stage
GROUP BY o.department

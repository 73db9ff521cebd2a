SELECT 'stage' AS scope, to_stage AS group_value, count(*) AS total_events, avg(days_in_stage) AS avg_days,
  CAST(max(days_in_stage) AS INTEGER) AS max_days
FROM fact_stage_events WHERE days_in_stage >= 0 GROUP BY to_stage
UNION ALL
SELECT 'assessment_department', department, count(*), avg(days_in_stage), CAST(max(days_in_stage) AS INTEGER)
FROM fact_stage_events WHERE days_in_stage >= 0 AND to_stage = 'Technical Assessment' GROUP BY department

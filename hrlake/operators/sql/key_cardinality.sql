SELECT 'silver_candidates' AS table_name, 'email' AS column_name, count(*) AS total_rows, count(email) AS non_null,
  count(DISTINCT email) AS distinct_values FROM silver_candidates
UNION ALL
SELECT 'silver_stage_events', 'from_stage', count(*), count(from_stage), count(DISTINCT from_stage) FROM silver_stage_events
UNION ALL
SELECT 'silver_stage_events', 'to_stage', count(*), count(to_stage), count(DISTINCT to_stage) FROM silver_stage_events

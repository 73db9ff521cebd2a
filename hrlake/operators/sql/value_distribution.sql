SELECT 'silver_jobs' AS table_name, 'status' AS column_name, CAST(status AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_jobs GROUP BY status
UNION ALL
SELECT 'silver_jobs' AS table_name, 'dq_unclosed_flag' AS column_name, CAST(dq_unclosed_flag AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_jobs GROUP BY dq_unclosed_flag
UNION ALL
SELECT 'silver_candidates' AS table_name, 'dq_duplicate_flag' AS column_name, CAST(dq_duplicate_flag AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_candidates GROUP BY dq_duplicate_flag
UNION ALL
SELECT 'silver_applications' AS table_name, 'source' AS column_name, CAST(source AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_applications GROUP BY source
UNION ALL
SELECT 'silver_stage_events' AS table_name, 'to_stage' AS column_name, CAST(to_stage AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_stage_events GROUP BY to_stage
UNION ALL
SELECT 'silver_stage_events' AS table_name, 'event_type' AS column_name, CAST(event_type AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_stage_events GROUP BY event_type
UNION ALL
SELECT 'silver_stage_events' AS table_name, 'rejection_reason' AS column_name, CAST(rejection_reason AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_stage_events GROUP BY rejection_reason
UNION ALL
SELECT 'silver_stage_events' AS table_name, 'dq_stage_skip_flag' AS column_name, CAST(dq_stage_skip_flag AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_stage_events GROUP BY dq_stage_skip_flag
UNION ALL
SELECT 'silver_stage_events' AS table_name, 'dq_date_sequence_flag' AS column_name, CAST(dq_date_sequence_flag AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_stage_events GROUP BY dq_date_sequence_flag
UNION ALL
SELECT 'silver_offers' AS table_name, 'offer_status' AS column_name, CAST(offer_status AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_offers GROUP BY offer_status
UNION ALL
SELECT 'silver_offers' AS table_name, 'dq_amount_flag' AS column_name, CAST(dq_amount_flag AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_offers GROUP BY dq_amount_flag
UNION ALL
SELECT 'silver_employees' AS table_name, 'status' AS column_name, CAST(status AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_employees GROUP BY status
UNION ALL
SELECT 'silver_employees' AS table_name, 'salary_dq_flag' AS column_name, CAST(salary_dq_flag AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_employees GROUP BY salary_dq_flag
UNION ALL
SELECT 'silver_employees' AS table_name, 'termination_reason' AS column_name, CAST(termination_reason AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_employees GROUP BY termination_reason
UNION ALL
SELECT 'silver_employees' AS table_name, 'department_canonical' AS column_name, CAST(department_canonical AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_employees GROUP BY department_canonical
UNION ALL
SELECT 'silver_headcount_plan' AS table_name, 'dq_plan_flag' AS column_name, CAST(dq_plan_flag AS VARCHAR) AS value, count(*) AS value_count, CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS pct_of_rows FROM silver_headcount_plan GROUP BY dq_plan_flag

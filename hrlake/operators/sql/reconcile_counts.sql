SELECT layer, table_name, row_count, source_row_count,
  CASE WHEN source_row_count IS NOT NULL THEN row_count = source_row_count END AS counts_match
FROM (
SELECT 'bronze' AS layer, 'ats_jobs' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS source_row_count FROM _b_ats_jobs
UNION ALL
SELECT 'bronze' AS layer, 'ats_candidates' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS source_row_count FROM _b_ats_candidates
UNION ALL
SELECT 'bronze' AS layer, 'ats_applications' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS source_row_count FROM _b_ats_applications
UNION ALL
SELECT 'bronze' AS layer, 'ats_stage_events' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS source_row_count FROM _b_ats_stage_events
UNION ALL
SELECT 'bronze' AS layer, 'ats_offers' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS source_row_count FROM _b_ats_offers
UNION ALL
SELECT 'bronze' AS layer, 'hr_employees' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS source_row_count FROM _b_hr_employees
UNION ALL
SELECT 'bronze' AS layer, 'hr_reviews' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS source_row_count FROM _b_hr_reviews
UNION ALL
SELECT 'bronze' AS layer, 'hr_pay_changes' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS source_row_count FROM _b_hr_pay_changes
UNION ALL
SELECT 'bronze' AS layer, 'fin_headcount_plan' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS source_row_count FROM _b_fin_headcount_plan
UNION ALL
SELECT 'silver', 'silver_jobs', count(*), (SELECT count(*) FROM _b_ats_jobs) FROM silver_jobs
UNION ALL
SELECT 'silver', 'silver_candidates', count(*), (SELECT count(*) FROM _b_ats_candidates) FROM silver_candidates
UNION ALL
SELECT 'silver', 'silver_applications', count(*), (SELECT count(*) FROM _b_ats_applications) FROM silver_applications
UNION ALL
SELECT 'silver', 'silver_stage_events', count(*), (SELECT count(*) FROM _b_ats_stage_events) FROM silver_stage_events
UNION ALL
SELECT 'silver', 'silver_offers', count(*), (SELECT count(*) FROM _b_ats_offers) FROM silver_offers
UNION ALL
SELECT 'silver', 'silver_employees', count(*), (SELECT count(*) FROM _b_hr_employees) FROM silver_employees
UNION ALL
SELECT 'silver', 'silver_reviews', count(*), (SELECT count(*) FROM _b_hr_reviews) FROM silver_reviews
UNION ALL
SELECT 'silver', 'silver_pay_changes', count(*), (SELECT count(*) FROM _b_hr_pay_changes) FROM silver_pay_changes
UNION ALL
SELECT 'silver', 'silver_headcount_plan', count(*), (SELECT count(*) FROM _b_fin_headcount_plan) FROM silver_headcount_plan
UNION ALL
SELECT 'gold', 'dim_date', CAST(1461 AS BIGINT), NULL
UNION ALL
SELECT 'gold', 'dim_department', CAST(8 AS BIGINT), NULL
UNION ALL
SELECT 'gold', 'dim_source', CAST(11 AS BIGINT), NULL
UNION ALL
SELECT 'gold', 'dim_job', count(*), (SELECT count(*) FROM silver_jobs) FROM dim_job
UNION ALL
SELECT 'gold', 'dim_candidate', count(*), (SELECT count(*) FROM silver_candidates) FROM dim_candidate
UNION ALL
SELECT 'gold', 'fact_applications', count(*), NULL FROM fact_applications
UNION ALL
SELECT 'gold', 'fact_stage_events', count(*), (SELECT count(*) FROM silver_stage_events) FROM fact_stage_events
UNION ALL
SELECT 'gold', 'fact_offers', count(*), (SELECT count(*) FROM silver_offers) FROM fact_offers
UNION ALL
SELECT 'gold', 'fact_headcount', count(*), (SELECT count(*) FROM silver_headcount_plan) FROM fact_headcount
)

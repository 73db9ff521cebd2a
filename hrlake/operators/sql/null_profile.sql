SELECT table_name, column_name, raw_present, parsed, raw_present - parsed AS failed, null_count
FROM (
SELECT 'silver_jobs' AS table_name, 'requisition_open_date' AS column_name, (SELECT count(requisition_open_date) FROM _b_ats_jobs) AS raw_present, (SELECT count(requisition_open_date) FROM silver_jobs) AS parsed, (SELECT count(*) - count(requisition_open_date) FROM silver_jobs) AS null_count
UNION ALL
SELECT 'silver_jobs' AS table_name, 'requisition_close_date' AS column_name, (SELECT count(requisition_close_date) FROM _b_ats_jobs) AS raw_present, (SELECT count(requisition_close_date) FROM silver_jobs) AS parsed, (SELECT count(*) - count(requisition_close_date) FROM silver_jobs) AS null_count
UNION ALL
SELECT 'silver_jobs' AS table_name, 'target_fill_date' AS column_name, (SELECT count(target_fill_date) FROM _b_ats_jobs) AS raw_present, (SELECT count(target_fill_date) FROM silver_jobs) AS parsed, (SELECT count(*) - count(target_fill_date) FROM silver_jobs) AS null_count
UNION ALL
SELECT 'silver_jobs' AS table_name, 'headcount_approved' AS column_name, (SELECT count(headcount_approved) FROM _b_ats_jobs) AS raw_present, (SELECT count(headcount_approved) FROM silver_jobs) AS parsed, (SELECT count(*) - count(headcount_approved) FROM silver_jobs) AS null_count
UNION ALL
SELECT 'silver_candidates' AS table_name, 'created_date' AS column_name, (SELECT count(created_date) FROM _b_ats_candidates) AS raw_present, (SELECT count(created_date) FROM silver_candidates) AS parsed, (SELECT count(*) - count(created_date) FROM silver_candidates) AS null_count
UNION ALL
SELECT 'silver_applications' AS table_name, 'application_date' AS column_name, (SELECT count(application_date) FROM _b_ats_applications) AS raw_present, (SELECT count(application_date) FROM silver_applications) AS parsed, (SELECT count(*) - count(application_date) FROM silver_applications) AS null_count
UNION ALL
SELECT 'silver_applications' AS table_name, 'current_stage_date' AS column_name, (SELECT count(current_stage_date) FROM _b_ats_applications) AS raw_present, (SELECT count(current_stage_date) FROM silver_applications) AS parsed, (SELECT count(*) - count(current_stage_date) FROM silver_applications) AS null_count
UNION ALL
SELECT 'silver_stage_events' AS table_name, 'event_date' AS column_name, (SELECT count(event_date) FROM _b_ats_stage_events) AS raw_present, (SELECT count(event_date) FROM silver_stage_events) AS parsed, (SELECT count(*) - count(event_date) FROM silver_stage_events) AS null_count
UNION ALL
SELECT 'silver_offers' AS table_name, 'offer_date' AS column_name, (SELECT count(offer_date) FROM _b_ats_offers) AS raw_present, (SELECT count(offer_date) FROM silver_offers) AS parsed, (SELECT count(*) - count(offer_date) FROM silver_offers) AS null_count
UNION ALL
SELECT 'silver_offers' AS table_name, 'accepted_date' AS column_name, (SELECT count(accepted_date) FROM _b_ats_offers) AS raw_present, (SELECT count(accepted_date) FROM silver_offers) AS parsed, (SELECT count(*) - count(accepted_date) FROM silver_offers) AS null_count
UNION ALL
SELECT 'silver_offers' AS table_name, 'offer_amount' AS column_name, (SELECT count(offer_amount) FROM _b_ats_offers) AS raw_present, (SELECT count(offer_amount) FROM silver_offers) AS parsed, (SELECT count(*) - count(offer_amount) FROM silver_offers) AS null_count
UNION ALL
SELECT 'silver_employees' AS table_name, 'hire_date' AS column_name, (SELECT count(hire_date) FROM _b_hr_employees) AS raw_present, (SELECT count(hire_date) FROM silver_employees) AS parsed, (SELECT count(*) - count(hire_date) FROM silver_employees) AS null_count
UNION ALL
SELECT 'silver_employees' AS table_name, 'start_date' AS column_name, (SELECT count(start_date) FROM _b_hr_employees) AS raw_present, (SELECT count(start_date) FROM silver_employees) AS parsed, (SELECT count(*) - count(start_date) FROM silver_employees) AS null_count
UNION ALL
SELECT 'silver_employees' AS table_name, 'termination_date' AS column_name, (SELECT count(termination_date) FROM _b_hr_employees) AS raw_present, (SELECT count(termination_date) FROM silver_employees) AS parsed, (SELECT count(*) - count(termination_date) FROM silver_employees) AS null_count
UNION ALL
SELECT 'silver_employees' AS table_name, 'salary_amount' AS column_name, (SELECT count(salary_amount) FROM _b_hr_employees) AS raw_present, (SELECT count(salary_amount) FROM silver_employees) AS parsed, (SELECT count(*) - count(salary_amount) FROM silver_employees) AS null_count
UNION ALL
SELECT 'silver_reviews' AS table_name, 'rating' AS column_name, (SELECT count(rating) FROM _b_hr_reviews) AS raw_present, (SELECT count(rating) FROM silver_reviews) AS parsed, (SELECT count(*) - count(rating) FROM silver_reviews) AS null_count
UNION ALL
SELECT 'silver_reviews' AS table_name, 'submitted_date' AS column_name, (SELECT count(submitted_date) FROM _b_hr_reviews) AS raw_present, (SELECT count(submitted_date) FROM silver_reviews) AS parsed, (SELECT count(*) - count(submitted_date) FROM silver_reviews) AS null_count
UNION ALL
SELECT 'silver_pay_changes' AS table_name, 'change_date' AS column_name, (SELECT count(change_date) FROM _b_hr_pay_changes) AS raw_present, (SELECT count(change_date) FROM silver_pay_changes) AS parsed, (SELECT count(*) - count(change_date) FROM silver_pay_changes) AS null_count
UNION ALL
SELECT 'silver_pay_changes' AS table_name, 'old_salary' AS column_name, (SELECT count(old_salary) FROM _b_hr_pay_changes) AS raw_present, (SELECT count(old_salary) FROM silver_pay_changes) AS parsed, (SELECT count(*) - count(old_salary) FROM silver_pay_changes) AS null_count
UNION ALL
SELECT 'silver_pay_changes' AS table_name, 'new_salary' AS column_name, (SELECT count(new_salary) FROM _b_hr_pay_changes) AS raw_present, (SELECT count(new_salary) FROM silver_pay_changes) AS parsed, (SELECT count(*) - count(new_salary) FROM silver_pay_changes) AS null_count
UNION ALL
SELECT 'silver_headcount_plan' AS table_name, 'headcount_approved' AS column_name, (SELECT count(headcount_approved) FROM _b_fin_headcount_plan) AS raw_present, (SELECT count(headcount_approved) FROM silver_headcount_plan) AS parsed, (SELECT count(*) - count(headcount_approved) FROM silver_headcount_plan) AS null_count
UNION ALL
SELECT 'silver_headcount_plan' AS table_name, 'headcount_actual' AS column_name, (SELECT count(headcount_actual) FROM _b_fin_headcount_plan) AS raw_present, (SELECT count(headcount_actual) FROM silver_headcount_plan) AS parsed, (SELECT count(*) - count(headcount_actual) FROM silver_headcount_plan) AS null_count
)

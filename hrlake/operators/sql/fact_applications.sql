SELECT
  a.application_id, a.candidate_id AS candidate_key, a.job_id AS job_key,
  CAST(CASE a.source WHEN 'Direct Application' THEN 1 WHEN 'Employee Referral' THEN 2 WHEN 'GitHub Sourcing' THEN 3 WHEN 'Glassdoor' THEN 4 WHEN 'Indeed' THEN 5 WHEN 'LinkedIn Organic' THEN 6 WHEN 'LinkedIn Paid' THEN 7 WHEN 'LinkedIn Recruiter' THEN 8 WHEN 'Other' THEN 9 WHEN 'Recruitment Agency' THEN 10 WHEN 'University Partnership' THEN 11 END AS BIGINT) AS source_key,
  j.department_key,
  CASE WHEN a.application_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31' THEN CAST(strftime(a.application_date, '%Y%m%d') AS INTEGER) END AS application_date_key,
  CASE WHEN e.start_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31' THEN CAST(strftime(e.start_date, '%Y%m%d') AS INTEGER) END AS hired_date_key,
  a.application_date, a.current_stage, a.hired, a.rejected, a.withdrawn,
  e.start_date AS hired_date,
  CASE WHEN a.hired THEN CAST(e.start_date - a.application_date AS INTEGER) END AS days_to_hire,
  CAST(o.offer_date - a.application_date AS INTEGER) AS days_to_offer,
  o.offer_amount, o.offer_currency, o.offer_status, o.equity_offered,
  CASE WHEN CASE a.source WHEN 'Direct Application' THEN 1 WHEN 'Employee Referral' THEN 2 WHEN 'GitHub Sourcing' THEN 3 WHEN 'Glassdoor' THEN 4 WHEN 'Indeed' THEN 5 WHEN 'LinkedIn Organic' THEN 6 WHEN 'LinkedIn Paid' THEN 7 WHEN 'LinkedIn Recruiter' THEN 8 WHEN 'Other' THEN 9 WHEN 'Recruitment Agency' THEN 10 WHEN 'University Partnership' THEN 11 END IS NOT NULL THEN a.source END AS source_name,
  CASE a.source WHEN 'LinkedIn Organic' THEN 'Organic' WHEN 'Direct Application' THEN 'Organic' WHEN 'Indeed' THEN 'Organic' WHEN 'Glassdoor' THEN 'Organic' WHEN 'LinkedIn Paid' THEN 'Paid' WHEN 'Employee Referral' THEN 'Referral' WHEN 'LinkedIn Recruiter' THEN 'Outbound' WHEN 'Recruitment Agency' THEN 'Outbound' WHEN 'GitHub Sourcing' THEN 'Outbound' WHEN 'University Partnership' THEN 'Outbound' WHEN 'Other' THEN 'Other' END AS source_category,
  j.job_title, j.job_level, j.department, j.recruiter_id, j.hiring_manager_id,
  q.avg_performance_rating,
  coalesce(e.pre_ats, false) AS pre_ats
FROM silver_applications a
LEFT JOIN dim_job j ON j.job_key = a.job_id
LEFT JOIN best_offer o ON o.application_id = a.application_id
LEFT JOIN silver_employees e ON e.ats_candidate_id = a.candidate_id AND a.hired
LEFT JOIN quality_of_hire q ON q.employee_id = e.employee_id

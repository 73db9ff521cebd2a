SELECT
  application_id, candidate_id, job_id,
  CASE lower(trim(source)) WHEN 'linkedin organic' THEN 'LinkedIn Organic' WHEN 'linkedin' THEN 'LinkedIn Organic' WHEN 'linked in' THEN 'LinkedIn Organic' WHEN 'li' THEN 'LinkedIn Organic' WHEN 'linkedin jobs' THEN 'LinkedIn Organic' WHEN 'linkedin.com' THEN 'LinkedIn Organic' WHEN 'linkedin paid' THEN 'LinkedIn Paid' WHEN 'linkedin sponsored' THEN 'LinkedIn Paid' WHEN 'linkedin ads' THEN 'LinkedIn Paid' WHEN 'linkedin paid job' THEN 'LinkedIn Paid' WHEN 'linkedin recruiter' THEN 'LinkedIn Recruiter' WHEN 'li recruiter' THEN 'LinkedIn Recruiter' WHEN 'linkedin inmail' THEN 'LinkedIn Recruiter' WHEN 'linkedin inmails' THEN 'LinkedIn Recruiter' WHEN 'employee referral' THEN 'Employee Referral' WHEN 'referral' THEN 'Employee Referral' WHEN 'internal referral' THEN 'Employee Referral' WHEN 'ee referral' THEN 'Employee Referral' WHEN 'employee ref' THEN 'Employee Referral' WHEN 'direct application' THEN 'Direct Application' WHEN 'direct' THEN 'Direct Application' WHEN 'careers page' THEN 'Direct Application' WHEN 'company website' THEN 'Direct Application' WHEN 'careers site' THEN 'Direct Application' WHEN 'indeed' THEN 'Indeed' WHEN 'indeed.com' THEN 'Indeed' WHEN 'glassdoor' THEN 'Glassdoor' WHEN 'glassdoor.com' THEN 'Glassdoor' WHEN 'recruitment agency' THEN 'Recruitment Agency' WHEN 'agency' THEN 'Recruitment Agency' WHEN 'external recruiter' THEN 'Recruitment Agency' WHEN 'headhunter' THEN 'Recruitment Agency' WHEN 'github sourcing' THEN 'GitHub Sourcing' WHEN 'github' THEN 'GitHub Sourcing' WHEN 'university partnership' THEN 'University Partnership' ELSE 'Other' END AS source,
  source_subtype,
  coalesce(CASE WHEN regexp_matches(application_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$') THEN CAST(try_strptime(regexp_extract(application_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(application_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(application_date, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(application_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(application_date, '%m/%d/%Y') AS DATE) END) AS application_date,
  current_stage,
  coalesce(CASE WHEN regexp_matches(current_stage_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$') THEN CAST(try_strptime(regexp_extract(current_stage_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(current_stage_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(current_stage_date, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(current_stage_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(current_stage_date, '%m/%d/%Y') AS DATE) END) AS current_stage_date,
  coalesce(lower(trim(hired)) = 'true', false) AS hired,
  coalesce(lower(trim(rejected)) = 'true', false) AS rejected,
  coalesce(lower(trim(withdrawn)) = 'true', false) AS withdrawn
FROM _b_ats_applications

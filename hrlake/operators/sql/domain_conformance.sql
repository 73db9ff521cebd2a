SELECT 'ats_applications' AS table_name, 'source' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE coalesce(lower(rtrim(source)) IN ('linkedin organic', 'linkedin paid', 'linkedin recruiter', 'employee referral', 'direct application', 'indeed', 'glassdoor', 'recruitment agency', 'github sourcing', 'university partnership', 'other'), false)) AS already_canonical, count(*) - count(source) AS null_count, CAST(count(*) FILTER (WHERE coalesce(lower(rtrim(source)) IN ('linkedin organic', 'linkedin paid', 'linkedin recruiter', 'employee referral', 'direct application', 'indeed', 'glassdoor', 'recruitment agency', 'github sourcing', 'university partnership', 'other'), false)) AS DOUBLE) * 100 / count(*) AS pct_canonical FROM _b_ats_applications
UNION ALL
SELECT 'ats_stage_events' AS table_name, 'from_stage' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE coalesce(lower(rtrim(from_stage)) IN ('applied', 'resume screen', 'recruiter screen', 'hiring manager screen', 'technical assessment', 'technical interview', 'final panel interview', 'reference check', 'offer', 'offer accepted', 'hired'), false)) AS already_canonical, count(*) - count(from_stage) AS null_count, CAST(count(*) FILTER (WHERE coalesce(lower(rtrim(from_stage)) IN ('applied', 'resume screen', 'recruiter screen', 'hiring manager screen', 'technical assessment', 'technical interview', 'final panel interview', 'reference check', 'offer', 'offer accepted', 'hired'), false)) AS DOUBLE) * 100 / count(*) AS pct_canonical FROM _b_ats_stage_events
UNION ALL
SELECT 'ats_stage_events' AS table_name, 'to_stage' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE coalesce(lower(rtrim(to_stage)) IN ('applied', 'resume screen', 'recruiter screen', 'hiring manager screen', 'technical assessment', 'technical interview', 'final panel interview', 'reference check', 'offer', 'offer accepted', 'hired'), false)) AS already_canonical, count(*) - count(to_stage) AS null_count, CAST(count(*) FILTER (WHERE coalesce(lower(rtrim(to_stage)) IN ('applied', 'resume screen', 'recruiter screen', 'hiring manager screen', 'technical assessment', 'technical interview', 'final panel interview', 'reference check', 'offer', 'offer accepted', 'hired'), false)) AS DOUBLE) * 100 / count(*) AS pct_canonical FROM _b_ats_stage_events

SELECT
  event_id, application_id, from_stage, to_stage, event_date, event_type,
  CASE WHEN lower(trim(event_type)) = 'rejected' AND (rejection_reason IS NULL OR trim(rejection_reason) = '')
       THEN 'REASON_NOT_RECORDED' ELSE rejection_reason END AS rejection_reason,
  interviewer_id, notes,
  '' AS dq_date_sequence_flag,
  CASE WHEN coalesce((CASE to_stage WHEN 'Applied' THEN 0 WHEN 'Resume Screen' THEN 1 WHEN 'Recruiter Screen' THEN 2 WHEN 'Hiring Manager Screen' THEN 3 WHEN 'Technical Assessment' THEN 4 WHEN 'Technical Interview' THEN 5 WHEN 'Final Panel Interview' THEN 6 WHEN 'Reference Check' THEN 7 WHEN 'Offer' THEN 8 WHEN 'Offer Accepted' THEN 9 WHEN 'Hired' THEN 10 END) - (CASE from_stage WHEN 'Applied' THEN 0 WHEN 'Resume Screen' THEN 1 WHEN 'Recruiter Screen' THEN 2 WHEN 'Hiring Manager Screen' THEN 3 WHEN 'Technical Assessment' THEN 4 WHEN 'Technical Interview' THEN 5 WHEN 'Final Panel Interview' THEN 6 WHEN 'Reference Check' THEN 7 WHEN 'Offer' THEN 8 WHEN 'Offer Accepted' THEN 9 WHEN 'Hired' THEN 10 END) > 2, false) THEN 'STAGE_SKIP_DETECTED' ELSE '' END AS dq_stage_skip_flag
FROM (
  SELECT event_id, application_id, CASE lower(trim(from_stage)) WHEN 'applied' THEN 'Applied' WHEN 'resume screen' THEN 'Resume Screen' WHEN 'cv review' THEN 'Resume Screen' WHEN 'resume review' THEN 'Resume Screen' WHEN 'cv screen' THEN 'Resume Screen' WHEN 'resume_screen' THEN 'Resume Screen' WHEN 'recruiter screen' THEN 'Recruiter Screen' WHEN 'phone screen' THEN 'Recruiter Screen' WHEN 'phone_screen' THEN 'Recruiter Screen' WHEN 'phone interview' THEN 'Recruiter Screen' WHEN 'recruiter call' THEN 'Recruiter Screen' WHEN 'recruiter_screen' THEN 'Recruiter Screen' WHEN 'hiring manager screen' THEN 'Hiring Manager Screen' WHEN 'hm screen' THEN 'Hiring Manager Screen' WHEN 'hm call' THEN 'Hiring Manager Screen' WHEN 'hiring_manager_screen' THEN 'Hiring Manager Screen' WHEN 'manager screen' THEN 'Hiring Manager Screen' WHEN 'technical assessment' THEN 'Technical Assessment' WHEN 'tech assessment' THEN 'Technical Assessment' WHEN 'technical_assessment' THEN 'Technical Assessment' WHEN 'take home task' THEN 'Technical Assessment' WHEN 'coding challenge' THEN 'Technical Assessment' WHEN 'technical interview' THEN 'Technical Interview' WHEN 'tech interview' THEN 'Technical Interview' WHEN 'technical_interview' THEN 'Technical Interview' WHEN 'live coding' THEN 'Technical Interview' WHEN 'final panel interview' THEN 'Final Panel Interview' WHEN 'panel' THEN 'Final Panel Interview' WHEN 'final panel' THEN 'Final Panel Interview' WHEN 'final interview' THEN 'Final Panel Interview' WHEN 'final_panel_interview' THEN 'Final Panel Interview' WHEN 'reference check' THEN 'Reference Check' WHEN 'refs' THEN 'Reference Check' WHEN 'reference_check' THEN 'Reference Check' WHEN 'references' THEN 'Reference Check' WHEN 'offer' THEN 'Offer' WHEN 'offer accepted' THEN 'Offer Accepted' WHEN 'hired' THEN 'Hired' ELSE trim(from_stage) END AS from_stage, CASE lower(trim(to_stage)) WHEN 'applied' THEN 'Applied' WHEN 'resume screen' THEN 'Resume Screen' WHEN 'cv review' THEN 'Resume Screen' WHEN 'resume review' THEN 'Resume Screen' WHEN 'cv screen' THEN 'Resume Screen' WHEN 'resume_screen' THEN 'Resume Screen' WHEN 'recruiter screen' THEN 'Recruiter Screen' WHEN 'phone screen' THEN 'Recruiter Screen' WHEN 'phone_screen' THEN 'Recruiter Screen' WHEN 'phone interview' THEN 'Recruiter Screen' WHEN 'recruiter call' THEN 'Recruiter Screen' WHEN 'recruiter_screen' THEN 'Recruiter Screen' WHEN 'hiring manager screen' THEN 'Hiring Manager Screen' WHEN 'hm screen' THEN 'Hiring Manager Screen' WHEN 'hm call' THEN 'Hiring Manager Screen' WHEN 'hiring_manager_screen' THEN 'Hiring Manager Screen' WHEN 'manager screen' THEN 'Hiring Manager Screen' WHEN 'technical assessment' THEN 'Technical Assessment' WHEN 'tech assessment' THEN 'Technical Assessment' WHEN 'technical_assessment' THEN 'Technical Assessment' WHEN 'take home task' THEN 'Technical Assessment' WHEN 'coding challenge' THEN 'Technical Assessment' WHEN 'technical interview' THEN 'Technical Interview' WHEN 'tech interview' THEN 'Technical Interview' WHEN 'technical_interview' THEN 'Technical Interview' WHEN 'live coding' THEN 'Technical Interview' WHEN 'final panel interview' THEN 'Final Panel Interview' WHEN 'panel' THEN 'Final Panel Interview' WHEN 'final panel' THEN 'Final Panel Interview' WHEN 'final interview' THEN 'Final Panel Interview' WHEN 'final_panel_interview' THEN 'Final Panel Interview' WHEN 'reference check' THEN 'Reference Check' WHEN 'refs' THEN 'Reference Check' WHEN 'reference_check' THEN 'Reference Check' WHEN 'references' THEN 'Reference Check' WHEN 'offer' THEN 'Offer' WHEN 'offer accepted' THEN 'Offer Accepted' WHEN 'hired' THEN 'Hired' ELSE trim(to_stage) END AS to_stage,
         coalesce(CASE WHEN regexp_matches(event_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$') THEN CAST(try_strptime(regexp_extract(event_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(event_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(event_date, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(event_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(event_date, '%m/%d/%Y') AS DATE) END) AS event_date, event_type, rejection_reason, interviewer_id, notes
  FROM _b_ats_stage_events
) e

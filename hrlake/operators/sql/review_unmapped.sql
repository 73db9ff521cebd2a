SELECT 'stage' AS kind, trim(v) AS raw_value, 'UNMAPPED_STAGE' AS flag, count(*) AS occurrences
FROM (SELECT from_stage AS v FROM _b_ats_stage_events UNION ALL SELECT to_stage FROM _b_ats_stage_events)
WHERE v IS NOT NULL AND lower(trim(v)) NOT IN ('applied', 'resume screen', 'cv review', 'resume review', 'cv screen', 'resume_screen', 'recruiter screen', 'phone screen', 'phone_screen', 'phone interview', 'recruiter call', 'recruiter_screen', 'hiring manager screen', 'hm screen', 'hm call', 'hiring_manager_screen', 'manager screen', 'technical assessment', 'tech assessment', 'technical_assessment', 'take home task', 'coding challenge', 'technical interview', 'tech interview', 'technical_interview', 'live coding', 'final panel interview', 'panel', 'final panel', 'final interview', 'final_panel_interview', 'reference check', 'refs', 'reference_check', 'references', 'offer', 'offer accepted', 'hired')
GROUP BY trim(v)
UNION ALL
SELECT 'source', trim(b.source), 'UNMAPPED_SOURCE', count(*)
FROM _b_ats_applications b JOIN silver_applications s ON s.application_id = b.application_id
WHERE b.source IS NOT NULL AND s.source = 'Other' AND lower(trim(b.source)) <> 'other'
GROUP BY trim(b.source)

SELECT
  job_id, job_title, department, location, employment_type,
  CASE WHEN regexp_matches(requisition_open_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$')
       THEN CAST(try_strptime(regexp_extract(requisition_open_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END AS requisition_open_date,
  CASE WHEN regexp_matches(requisition_close_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$')
       THEN CAST(try_strptime(regexp_extract(requisition_close_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END AS requisition_close_date,
  hiring_manager_id, recruiter_id,
  CASE WHEN regexp_matches(trim(headcount_approved), '^[0-9]+$') THEN TRY_CAST(trim(headcount_approved) AS INTEGER) END AS headcount_approved,
  lower(trim(status)) AS status,
  CASE WHEN regexp_matches(target_fill_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$')
       THEN CAST(try_strptime(regexp_extract(target_fill_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END AS target_fill_date,
  job_level,
  CASE WHEN lower(trim(status)) = 'open'
        AND CASE WHEN regexp_matches(requisition_open_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$')
                 THEN CAST(try_strptime(regexp_extract(requisition_open_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END
            < DATE '2025-07-01' - INTERVAL 120 DAY
       THEN 'POSSIBLY_UNCLOSED' ELSE '' END AS dq_unclosed_flag
FROM _b_ats_jobs

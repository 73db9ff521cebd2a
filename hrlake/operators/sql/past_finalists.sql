WITH role AS (SELECT job_id, status, lower(trim(job_title)) AS title, lower(trim(job_level)) AS level FROM silver_jobs WHERE job_title IS NOT NULL AND job_level IS NOT NULL),
f AS (
  SELECT a.candidate_id, a.application_id, a.application_date, max(s.stage_rank) AS stage_rank, any_value(r.title) AS title, any_value(r.level) AS level
  FROM silver_applications a JOIN silver_stage_events e USING (application_id) JOIN stage_funnel s ON s.stage = e.to_stage JOIN role r ON r.job_id = a.job_id
  WHERE (a.rejected OR a.withdrawn) AND NOT coalesce(a.hired, false)
    AND a.candidate_id NOT IN (SELECT candidate_id FROM silver_applications WHERE hired AND candidate_id IS NOT NULL)
  GROUP BY 1, 2, 3 HAVING max(s.stage_rank) >= (SELECT stage_rank FROM stage_funnel WHERE stage = 'Final Panel Interview')
),
c AS (
  SELECT q.job_id, f.*, row_number() OVER (PARTITION BY q.job_id, f.candidate_id ORDER BY f.stage_rank DESC, f.application_date DESC NULLS LAST, f.application_id) AS k
  FROM role q JOIN f ON f.title = q.title AND f.level = q.level
  WHERE q.status = 'open' AND NOT EXISTS (SELECT 1 FROM silver_applications own WHERE own.job_id = q.job_id AND own.candidate_id = f.candidate_id)
),
p AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY stage_rank DESC, application_date DESC NULLS LAST, application_id) AS position FROM c WHERE k = 1)
SELECT job_id, CAST(position AS INTEGER) AS position, candidate_id, application_id, stage_rank, application_date FROM p WHERE position <= 20

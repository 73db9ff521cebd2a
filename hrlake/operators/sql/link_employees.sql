WITH emp AS (SELECT employee_id, lower(trim(coalesce(e.first_name, ''))) || ' ' || lower(trim(coalesce(e.last_name, ''))) AS name, hire_date FROM silver_employees e WHERE ats_candidate_id IS NULL),
cand AS (SELECT candidate_id, lower(trim(coalesce(c.first_name, ''))) || ' ' || lower(trim(coalesce(c.last_name, ''))) AS name FROM silver_candidates c),
matches AS (SELECT emp.employee_id, cand.candidate_id FROM emp JOIN cand ON cand.name = emp.name),
confirmed AS (
  SELECT emp.employee_id, cand.candidate_id, min(abs(CAST(o.accepted_date - emp.hire_date AS INTEGER))) AS gap
  FROM emp JOIN cand ON cand.name = emp.name
  JOIN silver_applications a ON a.candidate_id = cand.candidate_id
  JOIN silver_offers o ON o.application_id = a.application_id
  WHERE lower(trim(o.offer_status)) = 'accepted' AND o.accepted_date IS NOT NULL
    AND abs(CAST(o.accepted_date - emp.hire_date AS INTEGER)) <= 7
  GROUP BY 1, 2
),
best AS (
  SELECT employee_id, candidate_id, gap FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY gap, candidate_id) AS rn FROM confirmed
  ) WHERE rn = 1
),
per AS (SELECT employee_id, count(DISTINCT candidate_id) AS n, min(candidate_id) AS first FROM matches GROUP BY 1)
SELECT per.employee_id, coalesce(best.candidate_id, per.first) AS candidate_id,
  CASE WHEN best.candidate_id IS NOT NULL THEN 'CONFIRMED' ELSE 'PROBABLE_MATCH' END AS match_status,
  CAST(best.gap AS INTEGER) AS gap_days, per.n AS candidate_matches
FROM per LEFT JOIN best ON best.employee_id = per.employee_id

SELECT
  c.candidate_id, c.first_name, c.last_name, c.email, c.phone, c.location_city, c.location_country,
  c.current_company, c.current_title, c.linkedin_url, c.created_date,
  CASE WHEN d.email IS NOT NULL THEN 'PROBABLE_DUPLICATE' ELSE '' END AS dq_duplicate_flag
FROM (
  SELECT candidate_id, first_name, last_name, lower(trim(email)) AS email, phone, location_city,
         location_country, current_company, current_title, linkedin_url,
         CASE WHEN regexp_matches(created_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$')
              THEN CAST(try_strptime(regexp_extract(created_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END AS created_date
  FROM _b_ats_candidates
) c
LEFT JOIN (
  SELECT lower(trim(email)) AS email FROM _b_ats_candidates
  WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1
) d ON c.email = d.email

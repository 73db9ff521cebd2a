SELECT
  o.offer_id, o.application_id, a.candidate_id AS candidate_key, a.job_id AS job_key,
  j.department, j.job_level, j.recruiter_id, j.department_key,
  CASE WHEN o.offer_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31' THEN CAST(strftime(o.offer_date, '%Y%m%d') AS INTEGER) END AS offer_date_key,
  CASE WHEN o.accepted_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31' THEN CAST(strftime(o.accepted_date, '%Y%m%d') AS INTEGER) END AS accepted_date_key,
  o.offer_date, o.accepted_date, o.offer_amount, o.offer_currency, o.offer_status, o.equity_offered, o.decline_reason,
  CASE WHEN o.accepted_date IS NOT NULL THEN CAST(o.accepted_date - o.offer_date AS INTEGER) END AS days_to_accept,
  coalesce(lower(trim(o.offer_status)) = 'accepted', false) AS is_accepted
FROM silver_offers o
LEFT JOIN silver_applications a ON a.application_id = o.application_id
LEFT JOIN dim_job j ON j.job_key = a.job_id

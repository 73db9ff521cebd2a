SELECT application_id, source, source_subtype, refined_source, refined_source <> source AS changed FROM (
  SELECT application_id, source, source_subtype,
    CASE WHEN contains(lower(source_subtype), 'recruiter') OR contains(lower(source_subtype), 'inmail') THEN 'LinkedIn Recruiter'
         WHEN contains(lower(source_subtype), 'sponsored') OR contains(lower(source_subtype), 'paid') THEN 'LinkedIn Paid'
         WHEN source_subtype IS NOT NULL THEN 'LinkedIn Organic'
         ELSE source END AS refined_source
  FROM silver_applications WHERE source IN ('LinkedIn Organic', 'LinkedIn Paid', 'LinkedIn Recruiter')
)

-- Bronze hr_reviews: every column as text, exact '', 'nan', 'None' as NULL.
SELECT
  CASE WHEN CAST(review_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(review_id AS VARCHAR) END AS review_id,
  CASE WHEN CAST(employee_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(employee_id AS VARCHAR) END AS employee_id,
  CASE WHEN CAST(review_period AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(review_period AS VARCHAR) END AS review_period,
  CASE WHEN CAST(rating AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(rating AS VARCHAR) END AS rating,
  CASE WHEN CAST(reviewer_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(reviewer_id AS VARCHAR) END AS reviewer_id,
  CASE WHEN CAST(submitted_date AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(submitted_date AS VARCHAR) END AS submitted_date
FROM hr_reviews

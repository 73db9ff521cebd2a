SELECT review_id, employee_id, review_period, CASE WHEN regexp_matches(trim(rating), '^[0-9]+$') THEN TRY_CAST(trim(rating) AS INTEGER) END AS rating, reviewer_id,
       CASE WHEN regexp_matches(submitted_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$') THEN CAST(try_strptime(regexp_extract(submitted_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END AS submitted_date
FROM _b_hr_reviews

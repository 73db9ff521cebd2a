SELECT employee_id, avg(CAST(rating AS DOUBLE)) AS avg_performance_rating, count(rating) AS review_count
FROM silver_reviews WHERE employee_id IS NOT NULL GROUP BY employee_id

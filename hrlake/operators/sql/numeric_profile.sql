SELECT 'silver_reviews' AS table_name, 'rating' AS measure, count(rating) AS non_null, count(*) - count(rating) AS null_count, CAST(min(rating) AS DOUBLE) AS min_value, CAST(max(rating) AS DOUBLE) AS max_value, avg(CAST(rating AS DOUBLE)) AS mean_value FROM silver_reviews
UNION ALL
SELECT 'silver_employees' AS table_name, 'salary_amount' AS measure, count(salary_amount) AS non_null, count(*) - count(salary_amount) AS null_count, CAST(min(salary_amount) AS DOUBLE) AS min_value, CAST(max(salary_amount) AS DOUBLE) AS max_value, avg(CAST(salary_amount AS DOUBLE)) AS mean_value FROM silver_employees
UNION ALL
SELECT 'silver_pay_changes' AS table_name, 'old_salary' AS measure, count(old_salary) AS non_null, count(*) - count(old_salary) AS null_count, CAST(min(old_salary) AS DOUBLE) AS min_value, CAST(max(old_salary) AS DOUBLE) AS max_value, avg(CAST(old_salary AS DOUBLE)) AS mean_value FROM silver_pay_changes
UNION ALL
SELECT 'silver_pay_changes' AS table_name, 'new_salary' AS measure, count(new_salary) AS non_null, count(*) - count(new_salary) AS null_count, CAST(min(new_salary) AS DOUBLE) AS min_value, CAST(max(new_salary) AS DOUBLE) AS max_value, avg(CAST(new_salary AS DOUBLE)) AS mean_value FROM silver_pay_changes
UNION ALL
SELECT 'silver_pay_changes' AS table_name, 'raise' AS measure, count(new_salary - old_salary) AS non_null, count(*) - count(new_salary - old_salary) AS null_count, CAST(min(new_salary - old_salary) AS DOUBLE) AS min_value, CAST(max(new_salary - old_salary) AS DOUBLE) AS max_value, avg(CAST(new_salary - old_salary AS DOUBLE)) AS mean_value FROM silver_pay_changes WHERE old_salary IS NOT NULL AND new_salary IS NOT NULL

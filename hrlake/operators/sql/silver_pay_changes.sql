SELECT change_id, employee_id, CASE WHEN regexp_matches(change_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$') THEN CAST(try_strptime(regexp_extract(change_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END AS change_date,
       CASE WHEN regexp_matches(trim(old_salary), '^-?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(trim(old_salary) AS DECIMAL(12,2)) END AS old_salary, CASE WHEN regexp_matches(trim(new_salary), '^-?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(trim(new_salary) AS DECIMAL(12,2)) END AS new_salary, change_reason
FROM _b_hr_pay_changes

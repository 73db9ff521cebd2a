WITH q AS (
  SELECT 'Q' || quarter(d) || '_' || year(d) AS quarter, CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
  FROM (SELECT unnest(generate_series(DATE '2023-07-01', DATE '2025-04-01', INTERVAL 3 MONTH)) AS d)
),
c AS (SELECT * FROM silver_pay_changes WHERE change_date IS NOT NULL)
SELECT e.employee_id, q.quarter, q.quarter_end,
  CASE WHEN EXISTS (SELECT 1 FROM c WHERE c.employee_id = e.employee_id AND c.change_date <= q.quarter_end)
    THEN (SELECT new_salary FROM c WHERE c.employee_id = e.employee_id AND c.change_date <= q.quarter_end ORDER BY change_date DESC, change_id DESC LIMIT 1)
  WHEN EXISTS (SELECT 1 FROM c WHERE c.employee_id = e.employee_id)
    THEN (SELECT old_salary FROM c WHERE c.employee_id = e.employee_id ORDER BY change_date, change_id LIMIT 1)
  ELSE e.salary_amount END AS salary,
  e.salary_currency,
  (SELECT change_id FROM c WHERE c.employee_id = e.employee_id AND c.change_date <= q.quarter_end ORDER BY change_date DESC, change_id DESC LIMIT 1) AS change_id
FROM silver_employees e JOIN q ON e.start_date <= q.quarter_end AND (e.termination_date IS NULL OR e.termination_date > q.quarter_end)

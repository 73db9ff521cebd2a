-- Annual pay bands by country and level (low, high), as in the lookup module.
WITH bands(location_country, job_level, band_low, band_high) AS (VALUES
  ('Lithuania', 'ic1', 22000, 34000),
  ('Lithuania', 'ic2', 34000, 52000),
  ('Lithuania', 'ic3', 52000, 78000),
  ('Lithuania', 'manager', 68000, 95000),
  ('Lithuania', 'senior_manager', 85000, 115000),
  ('Lithuania', 'director', 105000, 145000),
  ('Lithuania', 'vp', 135000, 185000),
  ('Poland', 'ic1', 25000, 38000),
  ('Poland', 'ic2', 38000, 58000),
  ('Poland', 'ic3', 58000, 85000),
  ('Poland', 'manager', 72000, 100000),
  ('Poland', 'senior_manager', 88000, 118000),
  ('Poland', 'director', 108000, 148000),
  ('Poland', 'vp', 138000, 188000),
  ('Germany', 'ic1', 46000, 62000),
  ('Germany', 'ic2', 62000, 82000),
  ('Germany', 'ic3', 82000, 112000),
  ('Germany', 'manager', 92000, 128000),
  ('Germany', 'senior_manager', 110000, 145000),
  ('Germany', 'director', 130000, 170000),
  ('Germany', 'vp', 160000, 210000),
  ('Netherlands', 'ic1', 44000, 60000),
  ('Netherlands', 'ic2', 60000, 80000),
  ('Netherlands', 'ic3', 80000, 108000),
  ('Netherlands', 'manager', 90000, 125000),
  ('Netherlands', 'senior_manager', 108000, 142000),
  ('Netherlands', 'director', 128000, 168000),
  ('Netherlands', 'vp', 158000, 208000),
  ('United Kingdom', 'ic1', 36000, 52000),
  ('United Kingdom', 'ic2', 52000, 72000),
  ('United Kingdom', 'ic3', 72000, 98000),
  ('United Kingdom', 'manager', 88000, 120000),
  ('United Kingdom', 'senior_manager', 105000, 140000),
  ('United Kingdom', 'director', 125000, 165000),
  ('United Kingdom', 'vp', 155000, 205000),
  ('Estonia', 'ic1', 24000, 36000),
  ('Estonia', 'ic2', 36000, 56000),
  ('Estonia', 'ic3', 56000, 80000),
  ('Estonia', 'manager', 68000, 95000),
  ('Estonia', 'senior_manager', 85000, 115000),
  ('Estonia', 'director', 105000, 140000),
  ('Estonia', 'vp', 130000, 175000),
  ('Latvia', 'ic1', 20000, 30000),
  ('Latvia', 'ic2', 30000, 48000),
  ('Latvia', 'ic3', 48000, 72000),
  ('Latvia', 'manager', 62000, 88000),
  ('Latvia', 'senior_manager', 80000, 108000),
  ('Latvia', 'director', 100000, 135000),
  ('Latvia', 'vp', 125000, 168000),
  ('Ukraine', 'ic1', 18000, 28000),
  ('Ukraine', 'ic2', 28000, 44000),
  ('Ukraine', 'ic3', 44000, 68000),
  ('Ukraine', 'manager', 58000, 82000),
  ('Ukraine', 'senior_manager', 75000, 100000),
  ('Ukraine', 'director', 92000, 125000),
  ('Ukraine', 'vp', 118000, 158000)
),
low AS (
  SELECT employee_id, location_country, lower(trim(job_level)) AS job_level,
    CAST(CASE WHEN salary_dq_flag = 'PROBABLE_MONTHLY_CONVERTED' THEN salary_amount / 12 ELSE salary_amount END AS DECIMAL(12,2)) AS recorded_annual_amount,
    salary_currency
  FROM silver_employees
  WHERE salary_dq_flag <> 'MONTHLY_CONVERTED'
    AND CASE WHEN salary_dq_flag = 'PROBABLE_MONTHLY_CONVERTED' THEN salary_amount / 12 ELSE salary_amount END < 15000
)
SELECT l.employee_id, l.location_country, l.job_level, l.recorded_annual_amount, l.salary_currency,
  CAST(l.recorded_annual_amount * 12 AS DECIMAL(14,2)) AS amount_times_12, b.band_low, b.band_high,
  CASE WHEN coalesce(l.recorded_annual_amount * 12 BETWEEN b.band_low AND b.band_high, false)
       THEN 'PROBABLE_MONTHLY_ENTRY' ELSE 'SALARY_REVIEW_NEEDED' END AS review_flag
FROM low l LEFT JOIN bands b ON b.location_country = l.location_country AND b.job_level = l.job_level
  AND l.salary_currency = CASE WHEN b.location_country = 'United Kingdom' THEN 'GBP' ELSE 'EUR' END

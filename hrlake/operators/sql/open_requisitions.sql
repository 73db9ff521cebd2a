SELECT department, count(*) AS open_reqs, CAST(sum(headcount_approved) AS BIGINT) AS open_headcount
FROM silver_jobs WHERE status = 'open' GROUP BY department

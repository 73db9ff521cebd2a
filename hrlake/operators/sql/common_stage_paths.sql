WITH e AS (
  SELECT application_id, event_id, to_stage, row_number() OVER (PARTITION BY application_id ORDER BY event_date NULLS FIRST, event_id) AS k
  FROM (SELECT DISTINCT application_id, event_id, event_date, to_stage FROM silver_stage_events WHERE application_id IS NOT NULL AND to_stage IS NOT NULL)
),
p AS (
  SELECT DISTINCT a.application_id, b.k - a.k + 1 AS stages,
    (SELECT string_agg(m.to_stage, ' > ' ORDER BY m.k) FROM e m WHERE m.application_id = a.application_id AND m.k BETWEEN a.k AND b.k) AS path
  FROM e a JOIN e b ON b.application_id = a.application_id AND b.k > a.k
),
n AS (SELECT count(DISTINCT application_id) AS total FROM e)
SELECT path, CAST(any_value(stages) AS INTEGER) AS stages, count(*) AS applications, count(*) * 100.0 / any_value(n.total) AS share_pct,
  count(*) FILTER (application_id IN (SELECT application_id FROM silver_applications WHERE hired)) * 100.0 / count(*) AS hire_rate_pct
FROM p, n GROUP BY path HAVING count(*) >= 0.01 * any_value(n.total)

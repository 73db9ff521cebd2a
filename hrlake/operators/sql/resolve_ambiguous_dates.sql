WITH ev AS (
  SELECT event_id, application_id, event_date AS raw_event_date, coalesce(regexp_matches(event_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND TRY_CAST(split_part(event_date, '/', 1) AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(split_part(event_date, '/', 2) AS INTEGER) BETWEEN 1 AND 12 AND split_part(event_date, '/', 1) <> split_part(event_date, '/', 2) AND TRY_CAST(split_part(event_date, '/', 1) AS INTEGER) <> TRY_CAST(split_part(event_date, '/', 2) AS INTEGER), false) AS amb,
    CASE WHEN NOT coalesce(regexp_matches(event_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND TRY_CAST(split_part(event_date, '/', 1) AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(split_part(event_date, '/', 2) AS INTEGER) BETWEEN 1 AND 12 AND split_part(event_date, '/', 1) <> split_part(event_date, '/', 2) AND TRY_CAST(split_part(event_date, '/', 1) AS INTEGER) <> TRY_CAST(split_part(event_date, '/', 2) AS INTEGER), false) THEN coalesce(CASE WHEN regexp_matches(event_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$') THEN CAST(try_strptime(regexp_extract(event_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(event_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(event_date, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(event_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(event_date, '%m/%d/%Y') AS DATE) END) END AS known,
    CASE WHEN regexp_matches(event_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(event_date, '%d/%m/%Y') AS DATE) END AS dm, CASE WHEN regexp_matches(event_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(event_date, '%m/%d/%Y') AS DATE) END AS md
  FROM _b_ats_stage_events WHERE application_id IS NOT NULL
),
b AS (
  SELECT *, max(known) OVER (PARTITION BY application_id ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lo,
            min(known) OVER (PARTITION BY application_id ORDER BY event_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS hi
  FROM ev
),
f AS (
  SELECT b.event_id, b.application_id, b.raw_event_date, coalesce(b.lo, a.application_date) AS lower_bound, b.hi AS upper_bound,
    b.dm, b.md
  FROM b LEFT JOIN (SELECT application_id, min(application_date) AS application_date FROM silver_applications GROUP BY 1) a
    ON a.application_id = b.application_id
  WHERE b.amb
),
g AS (
  SELECT *, coalesce(dm IS NOT NULL AND (lower_bound IS NULL OR dm >= lower_bound) AND (upper_bound IS NULL OR dm <= upper_bound), false) AS fd,
            coalesce(md IS NOT NULL AND (lower_bound IS NULL OR md >= lower_bound) AND (upper_bound IS NULL OR md <= upper_bound), false) AS fm
  FROM f
)
SELECT DISTINCT event_id, application_id, raw_event_date, lower_bound, upper_bound,
  CASE WHEN fd AND NOT fm THEN dm WHEN fm AND NOT fd THEN md END AS event_date,
  CASE WHEN fd <> fm THEN '' ELSE 'DATE_AMBIGUOUS' END AS date_flag
FROM g

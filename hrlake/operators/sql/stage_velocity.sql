SELECT to_stage AS stage, count(*) AS total_events,
  CAST(round(CAST(avg(days_in_stage) AS DECIMAL(38,12)), 1) AS DOUBLE) AS avg_days_in_stage,
  CAST(round(CAST(quantile_cont(days_in_stage, 0.5) AS DECIMAL(38,12)), 1) AS DOUBLE) AS median_days,
  CAST(min(days_in_stage) AS INTEGER) AS min_days, CAST(max(days_in_stage) AS INTEGER) AS max_days,
  CAST(round(CAST(stddev_samp(days_in_stage) AS DECIMAL(38,12)), 1) AS DOUBLE) AS stdev_days
FROM fact_stage_events
WHERE days_in_stage IS NOT NULL AND days_in_stage >= 0 AND days_in_stage < 60 AND dq_date_sequence_flag = '' AND dq_stage_skip_flag = '' AND to_stage NOT IN ('Applied', 'Hired', 'Offer Accepted')
GROUP BY to_stage

SELECT DISTINCT * FROM silver_stage_events

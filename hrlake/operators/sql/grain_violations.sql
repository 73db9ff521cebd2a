SELECT 'fact_applications' AS table_name, 'application_id' AS key_column, application_id AS key_value, count(*) AS occurrences
FROM fact_applications WHERE application_id IS NOT NULL GROUP BY application_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_offers', 'offer_id', offer_id, count(*) FROM fact_offers WHERE offer_id IS NOT NULL GROUP BY offer_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_stage_events', 'event_id', event_id, count(*) FROM fact_stage_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1

SELECT
  offer_id, application_id,
  coalesce(CASE WHEN regexp_matches(offer_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$') THEN CAST(try_strptime(regexp_extract(offer_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(offer_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(offer_date, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(offer_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(offer_date, '%m/%d/%Y') AS DATE) END) AS offer_date,
  TRY_CAST((CASE WHEN regexp_matches(CASE WHEN NOT contains(offer_amount, ',') AND regexp_matches(regexp_replace(regexp_replace(offer_amount, '(EUR|GBP|USD|PLN|€|£|[$]|,|\s)', '', 'gi'), '[kK]$', ''), '[.][0-9]{3}$') THEN replace(regexp_replace(regexp_replace(offer_amount, '(EUR|GBP|USD|PLN|€|£|[$]|,|\s)', '', 'gi'), '[kK]$', ''), '.', '') ELSE regexp_replace(regexp_replace(offer_amount, '(EUR|GBP|USD|PLN|€|£|[$]|,|\s)', '', 'gi'), '[kK]$', '') END, '^-?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(CASE WHEN NOT contains(offer_amount, ',') AND regexp_matches(regexp_replace(regexp_replace(offer_amount, '(EUR|GBP|USD|PLN|€|£|[$]|,|\s)', '', 'gi'), '[kK]$', ''), '[.][0-9]{3}$') THEN replace(regexp_replace(regexp_replace(offer_amount, '(EUR|GBP|USD|PLN|€|£|[$]|,|\s)', '', 'gi'), '[kK]$', ''), '.', '') ELSE regexp_replace(regexp_replace(offer_amount, '(EUR|GBP|USD|PLN|€|£|[$]|,|\s)', '', 'gi'), '[kK]$', '') END AS DECIMAL(14,2)) END) * CASE WHEN regexp_matches(regexp_replace(offer_amount, '(EUR|GBP|USD|PLN|€|£|[$]|,|\s)', '', 'gi'), '[kK]$') THEN 1000 ELSE 1 END AS DECIMAL(12,2)) AS offer_amount,
  offer_currency,
  coalesce(lower(trim(equity_offered)) = 'true', false) AS equity_offered,
  offer_status, decline_reason,
  coalesce(CASE WHEN regexp_matches(accepted_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$') THEN CAST(try_strptime(regexp_extract(accepted_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_matches(accepted_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(accepted_date, '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_matches(accepted_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(accepted_date, '%m/%d/%Y') AS DATE) END) AS accepted_date,
  CASE WHEN offer_amount IS NOT NULL AND (TRY_CAST((CASE WHEN regexp_matches(CASE WHEN NOT contains(offer_amount, ',') AND regexp_matches(regexp_replace(regexp_replace(offer_amount, '(EUR|GBP|USD|PLN|€|£|[$]|,|\s)', '', 'gi'), '[kK]$', ''), '[.][0-9]{3}$') THEN replace(regexp_replace(regexp_replace(offer_amount, '(EUR|GBP|USD|PLN|€|£|[$]|,|\s)', '', 'gi'), '[kK]$', ''), '.', '') ELSE regexp_replace(regexp_replace(offer_amount, '(EUR|GBP|USD|PLN|€|£|[$]|,|\s)', '', 'gi'), '[kK]$', '') END, '^-?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(CASE WHEN NOT contains(offer_amount, ',') AND regexp_matches(regexp_replace(regexp_replace(offer_amount, '(EUR|GBP|USD|PLN|€|£|[$]|,|\s)', '', 'gi'), '[kK]$', ''), '[.][0-9]{3}$') THEN replace(regexp_replace(regexp_replace(offer_amount, '(EUR|GBP|USD|PLN|€|£|[$]|,|\s)', '', 'gi'), '[kK]$', ''), '.', '') ELSE regexp_replace(regexp_replace(offer_amount, '(EUR|GBP|USD|PLN|€|£|[$]|,|\s)', '', 'gi'), '[kK]$', '') END AS DECIMAL(14,2)) END) * CASE WHEN regexp_matches(regexp_replace(offer_amount, '(EUR|GBP|USD|PLN|€|£|[$]|,|\s)', '', 'gi'), '[kK]$') THEN 1000 ELSE 1 END AS DECIMAL(12,2))) IS NULL THEN 'AMOUNT_PARSE_ERROR' ELSE '' END AS dq_amount_flag
FROM _b_ats_offers

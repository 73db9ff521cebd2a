-- Bronze ats_offers: every column as text, exact '', 'nan', 'None' as NULL.
SELECT
  CASE WHEN CAST(offer_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(offer_id AS VARCHAR) END AS offer_id,
  CASE WHEN CAST(application_id AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(application_id AS VARCHAR) END AS application_id,
  CASE WHEN CAST(offer_date AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(offer_date AS VARCHAR) END AS offer_date,
  CASE WHEN CAST(offer_amount AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(offer_amount AS VARCHAR) END AS offer_amount,
  CASE WHEN CAST(offer_currency AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(offer_currency AS VARCHAR) END AS offer_currency,
  CASE WHEN CAST(equity_offered AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(equity_offered AS VARCHAR) END AS equity_offered,
  CASE WHEN CAST(offer_status AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(offer_status AS VARCHAR) END AS offer_status,
  CASE WHEN CAST(decline_reason AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(decline_reason AS VARCHAR) END AS decline_reason,
  CASE WHEN CAST(accepted_date AS VARCHAR) IN ('', 'nan', 'None') THEN NULL ELSE CAST(accepted_date AS VARCHAR) END AS accepted_date
FROM ats_offers

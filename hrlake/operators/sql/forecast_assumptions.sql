SELECT * FROM (VALUES
  ('Data as-of date', '2025-07-01'),
  ('Forecast start', '2025-06-01'),
  ('Forecast end', '2025-12-31'),
  ('Board headcount target', '500'),
  ('Velocity lookback (months)', '6'),
  ('Current active headcount', (SELECT CAST(current_headcount AS VARCHAR) FROM active_headcount WHERE is_total)),
  ('Avg monthly hires (base)', (SELECT printf('%.2f', round_even(avg_monthly_hires, 2)) FROM hiring_velocity WHERE is_company)),
  ('Avg monthly attrition (base)', (SELECT printf('%.2f', round_even(avg_monthly_attrition, 2)) FROM hiring_velocity WHERE is_company)),
  ('Net monthly growth (base)', (SELECT printf('%.2f', round_even(net_monthly_growth, 2)) FROM hiring_velocity WHERE is_company)),
  ('Optimistic hire multiplier', '1.20 (+20%)'),
  ('Optimistic attrition multiplier', '0.90 (-10%)'),
  ('Pessimistic hire multiplier', '0.85 (-15%)'),
  ('Pessimistic attrition multiplier', '1.20 (+20%)')
) t(assumption, value)

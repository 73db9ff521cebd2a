SELECT p.scenario, p.closing_hc AS final_closing_hc, p.gap_to_target AS final_gap_to_target,
  p.pct_of_target AS final_pct_of_target,
  (SELECT current_headcount FROM active_headcount WHERE is_total) AS current_headcount,
  (500 - (SELECT current_headcount FROM active_headcount WHERE is_total)) / 7.0 AS needed_monthly_hires,
  (SELECT avg_monthly_hires FROM hiring_velocity WHERE is_company) AS current_monthly_hires,
  (500 - (SELECT current_headcount FROM active_headcount WHERE is_total)) / 7.0
    - (SELECT avg_monthly_hires FROM hiring_velocity WHERE is_company) AS hiring_shortfall
FROM project_headcount p WHERE p.month = DATE '2025-12-01'

SELECT month, month_label,
  max(closing_hc) FILTER (WHERE scenario = 'Base case') AS base_closing_hc,
  max(gap_to_target) FILTER (WHERE scenario = 'Base case') AS base_gap_to_target,
  max(pct_of_target) FILTER (WHERE scenario = 'Base case') AS base_pct_of_target,
  max(closing_hc) FILTER (WHERE scenario = 'Optimistic') AS optimistic_closing_hc,
  max(gap_to_target) FILTER (WHERE scenario = 'Optimistic') AS optimistic_gap_to_target,
  max(pct_of_target) FILTER (WHERE scenario = 'Optimistic') AS optimistic_pct_of_target,
  max(closing_hc) FILTER (WHERE scenario = 'Pessimistic') AS pessimistic_closing_hc,
  max(gap_to_target) FILTER (WHERE scenario = 'Pessimistic') AS pessimistic_gap_to_target,
  max(pct_of_target) FILTER (WHERE scenario = 'Pessimistic') AS pessimistic_pct_of_target
FROM project_headcount GROUP BY month, month_label

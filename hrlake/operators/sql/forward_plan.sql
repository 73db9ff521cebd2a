SELECT plan_id, finance_department AS department, quarter, headcount_total_approved, headcount_actual
FROM fact_headcount WHERE quarter IN ('Q3_2025', 'Q4_2025')

SELECT plan_id, 'EMERGENCY_ADJUSTED' AS exception_type, finance_department, quarter, headcount_approved, headcount_emergency_approved, headcount_total_approved, headcount_actual, headcount_variance FROM fact_headcount WHERE headcount_emergency_approved > 0
UNION ALL
SELECT plan_id, 'PLAN_NOT_SUBMITTED', finance_department, quarter, headcount_approved, headcount_emergency_approved, headcount_total_approved, headcount_actual, headcount_variance FROM fact_headcount WHERE dq_plan_flag = 'PLAN_NOT_SUBMITTED'

SELECT stage_rank, stage, applications_reached, dropped_out FROM stage_funnel

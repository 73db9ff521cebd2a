SELECT * FROM target_gap

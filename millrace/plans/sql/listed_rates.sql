SELECT * FROM burden_rates WHERE NOT (std_text_key IS NULL AND work_center IS NULL AND burden_rate IS NULL)

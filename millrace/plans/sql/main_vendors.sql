SELECT * FROM @supply_rows QUALIFY row_seq = min(row_seq) OVER (PARTITION BY material, period_key)

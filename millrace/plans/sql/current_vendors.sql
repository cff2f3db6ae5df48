SELECT material, vendor FROM @main_vendors QUALIFY by_time = max(by_time) OVER (PARTITION BY material)

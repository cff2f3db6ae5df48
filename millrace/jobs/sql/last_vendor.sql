SELECT material, vendor AS last_vendor
FROM vendor_history JOIN (SELECT DISTINCT period_key, from_oldest FROM @period_purchases) USING (period_key)
ANTI JOIN @excluded_parts ON material = part_number
WHERE from_oldest <= 10
QUALIFY row_number() OVER (PARTITION BY material ORDER BY from_oldest DESC, row_seq) = 1

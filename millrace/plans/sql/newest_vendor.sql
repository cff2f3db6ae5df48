SELECT material, period_key, vendor AS last_vendor
FROM vendor_history JOIN (SELECT DISTINCT period_key, from_newest FROM @period_purchases) USING (period_key)
ANTI JOIN @excluded_parts ON material = part_number
WHERE from_newest <= 10
QUALIFY row_number() OVER (PARTITION BY material ORDER BY from_newest, row_seq) = 1

WITH switch AS (
    SELECT material, period_key, lag(period_key) OVER series AS previous_period,
           lag(vendor) OVER series AS old_vendor, vendor AS new_vendor
    FROM @main_vendors
    WINDOW series AS (PARTITION BY material ORDER BY by_time)
    QUALIFY old_vendor <> new_vendor
), level AS (
    SELECT * FROM @price_levels
)
SELECT switch.*, earlier.level AS old_price, later.level AS new_price, later.level / earlier.level AS price_ratio
FROM switch
LEFT JOIN level AS earlier ON earlier.material = switch.material AND earlier.period_key = switch.previous_period
LEFT JOIN level AS later ON later.material = switch.material AND later.period_key = switch.period_key

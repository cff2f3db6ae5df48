WITH supply AS (
    SELECT *, count(DISTINCT vendor) OVER (PARTITION BY material) AS sources FROM @supply_rows
)
SELECT supply.vendor, count(DISTINCT material) AS materials,
       count(DISTINCT material) FILTER (supply.vendor = newest.vendor) AS current_materials,
       count(DISTINCT material) FILTER (sources = 1) AS sole_source_materials,
       arg_min(period_key, by_time) AS first_period, arg_max(period_key, by_time) AS last_period
FROM supply JOIN @current_vendors AS newest USING (material)
GROUP BY supply.vendor

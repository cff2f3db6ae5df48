WITH recent AS (
    SELECT material, price FROM @period_purchases WHERE from_newest <= 5 AND price IS NOT NULL
), quartile AS (
    SELECT material, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM recent GROUP BY ALL
), mean AS (
    SELECT material, avg(price) AS price FROM recent JOIN quartile USING (material)
    WHERE price BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
    GROUP BY material
)
SELECT material, coalesce(actual_cost, price) AS actual_cost
FROM mean ANTI JOIN @excluded_parts ON material = part_number
LEFT JOIN cost_overrides USING (material)

WITH work_order AS (
    SELECT order_id, material, hours_per_unit FROM @work_order_hours WHERE hours_per_unit IS NOT NULL
), quartile AS (
    SELECT material, quantile_cont(hours_per_unit, 0.25) AS q1, quantile_cont(hours_per_unit, 0.75) AS q3
    FROM work_order GROUP BY ALL
)
SELECT *, CASE WHEN hours_per_unit < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
               WHEN hours_per_unit > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
FROM work_order JOIN quartile USING (material)
WHERE side IS NOT NULL

WITH actual AS (
    SELECT material, count(*) AS orders, sum(operation_qty) AS units,
           sum(hours_worked) / sum(operation_qty) AS actual_hours_per_unit
    FROM @work_order_hours WHERE material IS NOT NULL AND operation_qty > 0 GROUP BY ALL
)
SELECT *, CASE WHEN isfinite(planned_hours_per_unit) AND planned_hours_per_unit > 0
               THEN actual_hours_per_unit / planned_hours_per_unit END AS actual_to_planned
FROM actual LEFT JOIN @planned_hours USING (material)

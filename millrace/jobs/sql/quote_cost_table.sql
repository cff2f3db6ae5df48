WITH plant AS (
    SELECT coalesce(sum(labor_cost + overhead_cost) / nullif(sum(hours_worked), 0), 0) AS rate
    FROM labor WHERE labor_cost + overhead_cost + hours_worked IS NOT NULL
)
SELECT material, actual_cost, last_vendor, ovs_cost, planned_hours_per_unit,
       CASE WHEN isfinite(coalesce(planned_hours_per_unit, 0))
            THEN coalesce(ovs_cost, 0) + coalesce(planned_hours_per_unit, 0) * (SELECT rate FROM plant)
       END AS conversion_cost
FROM @material_figures LEFT JOIN @last_vendor USING (material)
WHERE material <> '#'

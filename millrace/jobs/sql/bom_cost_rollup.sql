WITH assembly AS (
    SELECT DISTINCT material FROM @usable_lines
), exploded AS (
    SELECT * FROM @bom_explosion
), content AS (
    SELECT material, component, total_qty, is_leaf FROM exploded
    UNION ALL SELECT DISTINCT material, material, 1, false FROM exploded
), rolled AS (
    SELECT content.material,
           sum(total_qty * if(is_leaf AND isfinite(actual_cost), actual_cost, 0)) AS material_cost,
           sum(total_qty * if(isfinite(own.ovs_cost), own.ovs_cost, 0)) AS ovs_cost,
           sum(total_qty * if(isfinite(planned_hours_per_unit), planned_hours_per_unit, 0)) AS labor_hours,
           bool_and(NOT is_leaf OR actual_cost IS NOT NULL) AS priced
    FROM content LEFT JOIN @material_figures AS own ON own.material = component
    GROUP BY content.material
)
SELECT material, material_cost, ovs_cost, labor_hours, coalesce(priced, false) AS fully_priced
FROM assembly LEFT JOIN rolled USING (material)

WITH RECURSIVE lead_time AS MATERIALIZED (
    SELECT material, lead_days FROM @material_lead_time
), reach AS MATERIALIZED (
    SELECT * FROM @contained_materials
), need AS (
    SELECT material, due_date AS need_date, quantity, true AS is_ordered FROM @open_lines
    WHERE due_date IS NOT NULL AND material NOT IN (
        SELECT material FROM reach WHERE component IN (SELECT material FROM reach WHERE material = component)
    )
    UNION ALL
    SELECT component, need_date - coalesce(lead_days, 0)::INT, quantity * qty_per, false
    FROM need JOIN @usable_lines USING (material) LEFT JOIN lead_time USING (material)
)
SELECT material, date_trunc('week', need_date)::DATE AS need_week, sum(if(is_ordered, quantity, 0)) AS ordered_qty,
       sum(if(is_ordered, 0, quantity)) AS dependent_qty, min(need_date) AS first_need_date
FROM need GROUP BY ALL

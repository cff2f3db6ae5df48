WITH own AS (
    SELECT material AS id, lead_days FROM @material_lead_time
), stop AS (
    SELECT material, route, unnest(route) AS id FROM (SELECT DISTINCT material, route FROM @loop_free_chains)
), chain AS (
    SELECT material, route[1] AS component, coalesce(sum(lead_days), 0)::BIGINT AS days_below
    FROM stop LEFT JOIN own USING (id) GROUP BY material, route
), slowest AS (
    SELECT * FROM chain QUALIFY row_number() OVER (PARTITION BY material ORDER BY days_below DESC, component) = 1
)
SELECT material, coalesce(lead_days, 0) AS own_days, coalesce(lead_days, 0) + days_below AS total_days,
       component AS critical_component
FROM (SELECT DISTINCT material FROM @usable_lines) LEFT JOIN slowest USING (material) LEFT JOIN own ON id = material

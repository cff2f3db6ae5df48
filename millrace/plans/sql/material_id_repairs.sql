WITH id AS (
    SELECT 'labor' AS table_name, 'material' AS column_name, material FROM labor
    UNION ALL SELECT 'routing', 'material', material FROM routing
    UNION ALL SELECT 'ovs_orders', 'material', material FROM ovs_orders
    UNION ALL SELECT 'purchase_history', 'material', material FROM purchase_history
    UNION ALL SELECT 'vendor_history', 'material', material FROM vendor_history
    UNION ALL SELECT 'frames', 'part_number', part_number FROM frames
    UNION ALL SELECT 'extra_exclusions', 'part_number', part_number FROM extra_exclusions
    UNION ALL SELECT 'cost_overrides', 'material', material FROM cost_overrides
    UNION ALL SELECT 'bom_lines', 'material', material FROM bom_lines
    UNION ALL SELECT 'bom_lines', 'component', component FROM bom_lines
    UNION ALL SELECT 'sales_orders', 'material', material FROM sales_orders
), counted AS (
    SELECT table_name, column_name, material, count(*) AS row_count,
           translate(regexp_replace(trim(material, ' '), '[\x{2010}-\x{2014}\x{2212}]', '-', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS standard_id
    FROM id WHERE material IS NOT NULL GROUP BY table_name, column_name, material
)
SELECT *, standard_id IN (SELECT material FROM counted) AS is_known FROM counted WHERE material <> standard_id

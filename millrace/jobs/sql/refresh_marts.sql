SELECT 'ovs_cost_trend' AS mart, count(*) AS row_count FROM @ovs_cost_trend
UNION ALL SELECT 'ovs_current_cost', count(*) FROM @ovs_current_cost
UNION ALL SELECT 'purchase_price_trend', count(*) FROM @purchase_price_trend
UNION ALL SELECT 'material_actual_cost', count(*) FROM @material_actual_cost
UNION ALL SELECT 'last_vendor', count(*) FROM @last_vendor
UNION ALL SELECT 'process_wait_days', count(*) FROM @process_wait_days
UNION ALL SELECT 'work_center_load', count(*) FROM @work_center_load
UNION ALL SELECT 'work_order_hours', count(*) FROM @work_order_hours
UNION ALL SELECT 'planned_hours', count(*) FROM @planned_hours

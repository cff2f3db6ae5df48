SELECT * FROM @material_actual_cost
FULL JOIN @ovs_current_cost USING (material)
FULL JOIN @planned_hours USING (material)

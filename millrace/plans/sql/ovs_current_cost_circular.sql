WITH cost AS (
    SELECT *, count(*) OVER (PARTITION BY material) AS quarters FROM @quarterly_costs
)
SELECT own.material, own.quarter_label, own.ovs_cost, base.ovs_cost AS baseline_cost
FROM cost AS own JOIN cost AS base
  ON base.material = own.material AND base.place = if(own.place = 1, own.quarters, own.place - 1)
WHERE own.ovs_cost < 10 * base.ovs_cost
QUALIFY row_number() OVER (PARTITION BY own.material ORDER BY own.place DESC) = 1

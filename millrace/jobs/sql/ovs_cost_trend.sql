WITH trend AS (
    SELECT quarter_label, material, ovs_cost, lag(ovs_cost) OVER (PARTITION BY material ORDER BY place) AS last_q_cost
    FROM @quarterly_costs
)
SELECT *, CASE WHEN last_q_cost IS NULL OR (last_q_cost = 0 AND ovs_cost = 0) THEN 0
               WHEN last_q_cost <> 0 THEN round_even((ovs_cost - last_q_cost) / last_q_cost * 100, 0) / 100
          END AS delta_pct
FROM trend

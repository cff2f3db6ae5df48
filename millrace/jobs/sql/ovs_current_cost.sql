WITH plausible AS (
    SELECT * FROM @quarterly_costs
    QUALIFY ovs_cost < 10 * lag(ovs_cost) OVER (PARTITION BY material ORDER BY place)
)
SELECT material, arg_max(ovs_cost, place) AS ovs_cost FROM plausible GROUP BY material

WITH point AS (
    SELECT material, quantity, ln(worked / quantity) AS y,
           ln(sum(quantity) OVER (PARTITION BY material ORDER BY start_ts, order_id)) AS x
    FROM @work_orders WHERE worked > 0 AND quantity > 0
)
SELECT material, count(*) AS orders, sum(quantity) AS units,
       exp(regr_intercept(y, x)) AS first_unit_hours, pow(2, regr_slope(y, x)) AS learning_rate
FROM point GROUP BY material HAVING count(*) >= 5

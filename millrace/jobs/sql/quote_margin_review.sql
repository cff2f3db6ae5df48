WITH sold AS (
    SELECT *, order_date > max(order_date) OVER () - 210 AS is_recent FROM sales_orders
    WHERE order_date IS NOT NULL AND quantity > 0 AND unit_price > 0 AND customer <> '#' AND material <> '#'
), price AS (
    SELECT customer, material, last(unit_price ORDER BY order_date, row_seq) AS latest_price,
           sum(if(is_recent, quantity, 0)) AS recent_qty
    FROM sold GROUP BY ALL
), plant AS (
    SELECT coalesce(sum(labor_cost + overhead_cost) / nullif(sum(hours_worked), 0), 0) AS rate
    FROM labor WHERE labor_cost + overhead_cost + hours_worked IS NOT NULL
), quoted AS (
    SELECT material, material_cost + ovs_cost + labor_hours * (SELECT rate FROM plant) AS unit_cost, fully_priced
    FROM @bom_cost_rollup
)
SELECT price.*, unit_cost, coalesce(fully_priced, false) AS fully_priced, unit_cost / latest_price AS cost_to_price,
       recent_qty * if(unit_cost <= latest_price, 0, unit_cost - latest_price) AS shortfall
FROM price LEFT JOIN quoted USING (material)

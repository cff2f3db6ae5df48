WITH work_order AS (
    SELECT * FROM @work_orders
), level AS (
    SELECT material AS component, right(period_key, 4) || left(period_key, 2) AS since, level
    FROM @price_levels WHERE left(period_key, 2) BETWEEN '01' AND '04'
), need AS (
    SELECT order_id, material, component, qty_per, printf('%04d%02d', year(start_ts), quarter(start_ts)) AS needed
    FROM work_order JOIN @usable_lines USING (material)
), priced AS (
    SELECT order_id, material, sum(qty_per * level) AS unit_cost, count(*) - count(level) AS unpriced
    FROM need ASOF LEFT JOIN level ON need.component = level.component AND needed >= since
    GROUP BY ALL
)
SELECT order_id, material, coalesce(quantity, 0) AS quantity, booked_cost,
       coalesce(quantity * unit_cost, 0) AS component_cost, coalesce(unpriced, 0) AS unpriced_lines
FROM work_order LEFT JOIN priced USING (order_id, material)

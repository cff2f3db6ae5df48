SELECT component, year(start_ts)::INT AS work_year, quarter(start_ts)::INT AS quarter_no,
       count(DISTINCT (material, order_id)) AS orders, sum(work_order.quantity * qty_per) AS quantity
FROM @work_orders AS work_order JOIN @usable_lines USING (material)
WHERE work_order.quantity > 0 GROUP BY ALL

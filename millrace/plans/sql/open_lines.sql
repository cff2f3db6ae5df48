SELECT * FROM sales_orders WHERE ship_date IS NULL AND quantity > 0 AND material <> '#'

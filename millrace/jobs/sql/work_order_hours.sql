WITH booking AS (
    SELECT * FROM @counted_bookings WHERE order_id IS NOT NULL
), latest AS (
    SELECT order_id, fiscal_period FROM booking
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_seq DESC) = 1
), lot AS (
    SELECT order_id, material, operation_qty, coalesce(sum(hours_worked), 0) AS hours_worked
    FROM booking WHERE material IS NOT NULL AND operation_qty <> 0
    GROUP BY order_id, material, operation_qty
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY material DESC, operation_qty DESC) = 1
)
SELECT fiscal_period, order_id, material, operation_qty, hours_worked, hours_worked / operation_qty AS hours_per_unit
FROM latest LEFT JOIN lot USING (order_id)
WHERE regexp_matches(fiscal_period, '\s[0-9]{4}')

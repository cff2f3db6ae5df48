WITH line AS (
    SELECT try_cast(regexp_extract(fiscal_period, '[0-9]{2}$') AS INT) AS year_no,
           try_cast(regexp_extract(fiscal_period, '\b[0-9]{2}\b') AS INT) AS month_no,
           po_price, material, operation
    FROM ovs_orders
)
SELECT row_number() OVER (ORDER BY year_no DESC, month_no DESC, po_price DESC, material, operation) AS line_no, *
FROM line

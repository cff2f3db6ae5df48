WITH line AS (
    SELECT material, operation, po_price,
           try_cast(regexp_extract(fiscal_period, '\b[0-9]{2}\b') AS INT) AS mm,
           nullif(regexp_extract(fiscal_period, '[0-9]{2}$'), '') AS yy
    FROM ovs_orders
    WHERE po_amount IS NOT NULL AND material <> '#' AND NOT contains(coalesce(operation_desc, ''), 'QN')
      AND regexp_full_match(operation, '[0-9]{1,9}(\.[0-9]+)?')
), mean AS (
    SELECT if(mm BETWEEN 1 AND 12, 'Q' || ((mm + 2) // 3), 'nan') || ' ' || coalesce(yy, 'nan') AS quarter_label,
           material, operation, fsum(po_price ORDER BY abs(po_price) DESC) / count(*) AS price
    FROM line WHERE mm IS NOT NULL AND po_price IS NOT NULL GROUP BY ALL
), cost AS (
    SELECT quarter_label, mean.material, round_even(sum(price ORDER BY price) * 100, 0) / 100 AS ovs_cost
    FROM mean JOIN routing
      ON routing.material = mean.material AND routing.operation = try_cast(split_part(mean.operation, '.', 1) AS BIGINT)
    WHERE starts_with(std_text_key, '21-')
    GROUP BY ALL
), calendar AS (
    SELECT * FROM quarter_calendar
    QUALIFY row_number() OVER (PARTITION BY quarter_label ORDER BY cal_year, cal_month) = 1
)
SELECT cost.*, row_number() OVER (PARTITION BY material ORDER BY cal_year, cal_month, quarter_label) AS place
FROM cost LEFT JOIN calendar USING (quarter_label)

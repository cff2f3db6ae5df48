WITH line AS (
    SELECT po_amount,
           CASE WHEN regexp_full_match(fiscal_period, 'Period (0[1-9]|1[0-2]) [0-9]{4}')
                THEN fiscal_period END AS period,
           CASE WHEN contains(operation_desc, 'QN') THEN 'rework'
                WHEN coalesce(material, '#') = '#'
                     OR NOT regexp_full_match(coalesce(operation, ''), '[0-9]{1,9}(\.[0-9]+)?') THEN 'unassigned'
                WHEN EXISTS (FROM routing
                             WHERE routing.material = ovs_orders.material AND starts_with(std_text_key, '21-')
                               AND routing.operation = try_cast(split_part(ovs_orders.operation, '.', 1) AS BIGINT))
                    THEN 'routed'
                ELSE 'unrouted'
           END AS category
    FROM ovs_orders WHERE po_amount IS NOT NULL
)
SELECT right(period, 4)::INT AS fiscal_year, (period[8:9]::INT + 2) // 3 AS quarter_no, category,
       count(*) AS line_count, sum(po_amount) AS spend
FROM line GROUP BY ALL

WITH rule(table_name, column_name, pattern) AS (
    VALUES ('labor', 'order_id', '[0-9]{1,18}'),
           ('labor', 'operation', '[0-9]{1,18}'),
           ('labor', 'fiscal_period', 'Period [0-9]{2} [0-9]{4}'),
           ('ovs_orders', 'fiscal_period', 'Period [0-9]{2} [0-9]{4}'),
           ('ovs_orders', 'operation', '[0-9]{1,9}(\.[0-9]+)?'),
           ('purchase_history', 'period_key', '[0-9]{6}'),
           ('purchase_history', 'price_text', ' *-?[0-9]+(\.[0-9]+)? *'),
           ('vendor_history', 'period_key', '[0-9]{6}')
), cell(table_name, column_name, content) AS (
    SELECT 'labor', 'order_id', order_id FROM labor
    UNION ALL SELECT 'labor', 'operation', operation FROM labor
    UNION ALL SELECT 'labor', 'fiscal_period', fiscal_period FROM labor
    UNION ALL SELECT 'ovs_orders', 'fiscal_period', fiscal_period FROM ovs_orders
    UNION ALL SELECT 'ovs_orders', 'operation', if(contains(operation, 'Not'), '#', operation) FROM ovs_orders
    UNION ALL SELECT 'purchase_history', 'period_key', period_key FROM purchase_history
    UNION ALL SELECT 'purchase_history', 'price_text', price_text FROM purchase_history
    UNION ALL SELECT 'vendor_history', 'period_key', period_key FROM vendor_history
), classed AS (
    SELECT table_name, column_name,
           CASE WHEN content IS NULL THEN 'null'
                WHEN content = '#' THEN 'unassigned'
                WHEN regexp_full_match(if(column_name = 'price_text', translate(content, '$,', ''), content), pattern)
                    THEN 'valid'
                ELSE 'malformed'
           END AS kind
    FROM cell JOIN rule USING (table_name, column_name)
)
SELECT table_name, column_name,
       count(*) FILTER (kind = 'null') AS null_rows, count(*) FILTER (kind = 'unassigned') AS unassigned_rows,
       count(*) FILTER (kind = 'valid') AS valid_rows, count(*) FILTER (kind = 'malformed') AS malformed_rows
FROM rule LEFT JOIN classed USING (table_name, column_name)
GROUP BY ALL

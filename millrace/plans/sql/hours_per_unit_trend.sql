WITH period AS (
    SELECT material, right(fiscal_period, 4)::INT AS fiscal_year, fiscal_period[8:9]::INT AS period_no,
           count(*) AS orders, sum(hours_worked) / sum(operation_qty) AS hours_per_unit
    FROM @work_order_hours
    WHERE material IS NOT NULL AND operation_qty > 0 AND regexp_full_match(fiscal_period, 'Period [0-9]{2} [0-9]{4}')
    GROUP BY ALL
)
SELECT *, lag(hours_per_unit) OVER series AS previous_hours_per_unit,
       hours_per_unit / nullif(lag(hours_per_unit) OVER series, 0) AS ratio_to_previous
FROM period
WINDOW series AS (PARTITION BY material ORDER BY fiscal_year, period_no)

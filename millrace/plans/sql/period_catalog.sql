WITH period AS (
    SELECT period_key, right(period_key, 4)::INT AS fiscal_year, left(period_key, 2)::INT AS period_no,
           count(*) FILTER (is_price) AS price_rows, count(*) FILTER (NOT is_price) AS vendor_rows
    FROM (SELECT period_key, true AS is_price FROM purchase_history
          UNION ALL SELECT period_key, false FROM vendor_history)
    WHERE regexp_full_match(period_key, '[0-9]{6}')
    GROUP BY period_key
), ranked AS (
    SELECT period_key, row_number() OVER (ORDER BY fiscal_year, period_no)::INT AS period_rank,
           count(*) OVER () AS ranks
    FROM period WHERE price_rows > 0
)
SELECT period.*, period_rank, coalesce(period_rank > ranks - 5, false) AS in_cost_window,
       coalesce(period_rank <= 10, false) AS in_vendor_window
FROM period LEFT JOIN ranked USING (period_key)

WITH booking AS (
    SELECT row_seq, fiscal_period, order_id,
           try_cast(regexp_extract(fiscal_period, '\s([0-9]{4})', 1) AS INT) AS fiscal_year,
           try_cast(regexp_extract(fiscal_period, '\s([0-9]{2})', 1) AS INT) AS period_no
    FROM labor
)
SELECT *, row_number() OVER (ORDER BY fiscal_year, period_no, row_seq) AS line_no FROM booking

WITH reading AS (
    SELECT table_name, fiscal_period, count(*) AS row_count,
           try_cast(regexp_extract(fiscal_period, '\b[0-9]{2}\b') AS INT) AS short_month,
           nullif(regexp_extract(fiscal_period, '[0-9]{2}$'), '') AS short_year,
           try_cast(regexp_extract(fiscal_period, '\s([0-9]{2})', 1) AS INT) AS long_period,
           try_cast(regexp_extract(fiscal_period, '\s([0-9]{4})', 1) AS INT) AS long_year
    FROM (SELECT 'labor' AS table_name, fiscal_period FROM labor
          UNION ALL SELECT 'ovs_orders', fiscal_period FROM ovs_orders)
    GROUP BY table_name, fiscal_period
)
SELECT table_name, fiscal_period, row_count, short_month, short_year,
       CASE WHEN short_month BETWEEN 1 AND 12 THEN 'Q' || ((short_month + 2) // 3) END AS quarter_name,
       long_period, long_year,
       coalesce(short_month = long_period AND short_year::INT = long_year % 100, false) AS agree
FROM reading

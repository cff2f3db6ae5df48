WITH booking AS (
    SELECT *, try_cast(regexp_extract(fiscal_period, '^Period [0-9]{2} ([0-9]{4})$', 1) AS INT) AS fiscal_year,
              try_cast(regexp_extract(fiscal_period, '^Period ([0-9]{2}) [0-9]{4}$', 1) AS INT) AS period_no
    FROM labor
)
SELECT CASE grouping(fiscal_year, period_no, work_center)
           WHEN 0 THEN 'work_center' WHEN 1 THEN 'period' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       fiscal_year, period_no, work_center, count(*) AS bookings, coalesce(sum(hours_worked), 0) AS hours_worked,
       coalesce(sum(labor_cost), 0) AS labor_cost, coalesce(sum(overhead_cost), 0) AS overhead_cost
FROM booking
GROUP BY ROLLUP (fiscal_year, period_no, work_center)
HAVING count(*) > 0

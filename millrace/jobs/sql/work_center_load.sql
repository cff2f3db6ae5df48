WITH booking AS (
    SELECT work_center, hours_worked,
           regexp_extract(fiscal_period, '\b[0-9]{2}\b') AS mm,
           regexp_extract(fiscal_period, '[0-9]{2}$') AS yy
    FROM labor
    WHERE material IS DISTINCT FROM '#' AND order_id IS DISTINCT FROM '#' AND std_text_key IS DISTINCT FROM '#'
), monthly AS (
    SELECT mm || ' ' || yy AS month_label, work_center, coalesce(sum(hours_worked), 0) AS worked
    FROM booking WHERE mm <> '' AND yy <> '' GROUP BY ALL
), center AS (
    SELECT work_center, avg(worked) AS mean FROM monthly GROUP BY ALL
)
SELECT month_label, work_center,
       round_even(worked * 100, 0) / 100 AS hours_worked,
       round_even(mean * 100, 0) / 100 AS monthly_avg_hours
FROM monthly JOIN center USING (work_center)
JOIN (SELECT DISTINCT work_center, burden_rate FROM burden_rates) USING (work_center)

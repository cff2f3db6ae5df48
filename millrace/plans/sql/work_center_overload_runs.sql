WITH overloaded AS (
    SELECT *, avg(worked) OVER (PARTITION BY work_center) AS mean FROM @monthly_hours QUALIFY worked > mean
), marked AS (
    SELECT *, month_start - INTERVAL 1 MONTH IS DISTINCT FROM
              lag(month_start) OVER (PARTITION BY work_center ORDER BY month_start) AS opens
    FROM overloaded
), run AS (
    SELECT *, max(month_start) FILTER (opens) OVER (PARTITION BY work_center ORDER BY month_start) AS first_month
    FROM marked
)
SELECT work_center, first_month, max(month_start) AS last_month, count(*)::INT AS months,
       sum(worked) AS hours_worked, max(mean) AS monthly_avg_hours
FROM run GROUP BY ALL

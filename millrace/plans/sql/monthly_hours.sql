SELECT work_center, date_trunc('month', end_ts)::DATE AS month_start, coalesce(sum(hours_worked), 0) AS worked
FROM labor WHERE work_center <> '#' AND end_ts IS NOT NULL GROUP BY ALL

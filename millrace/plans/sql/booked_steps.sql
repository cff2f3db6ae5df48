SELECT material, order_id, operation::BIGINT AS step_no, last(work_center ORDER BY end_ts, row_seq) AS work_center,
       date_trunc('month', max(end_ts))::DATE AS month_start, max(operation_qty) AS quantity,
       coalesce(sum(hours_worked), 0) AS worked,
       coalesce(sum(coalesce(labor_cost, hours_worked * labor_rate)), 0) AS cost,
       coalesce(sum(hours_worked) FILTER (labor_cost IS NULL AND labor_rate IS NULL), 0) AS uncosted
FROM labor
WHERE material <> '#' AND order_id <> '#' AND work_center <> '#' AND end_ts IS NOT NULL
  AND regexp_full_match(operation, '[0-9]{1,18}')
GROUP BY material, order_id, step_no HAVING quantity > 0

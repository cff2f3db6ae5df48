SELECT material, order_id, min(end_ts) AS start_ts, max(end_ts) AS finish_ts, max(operation_qty) AS quantity,
       sum(hours_worked) AS worked, sum(coalesce(labor_cost, 0) + coalesce(overhead_cost, 0)) AS booked_cost
FROM labor WHERE material <> '#' AND order_id <> '#' AND end_ts IS NOT NULL GROUP BY ALL

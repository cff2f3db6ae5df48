WITH step AS (
    SELECT order_id, material, operation::BIGINT AS step_no, min(end_ts) AS first_ts
    FROM labor
    WHERE order_id <> '#' AND material <> '#' AND end_ts IS NOT NULL AND regexp_full_match(operation, '[0-9]{1,18}')
    GROUP BY ALL
), work_order AS (
    SELECT order_id, material, list(step_no ORDER BY first_ts, step_no) AS booked FROM step GROUP BY ALL
), route AS (
    SELECT material, list(DISTINCT operation) AS steps FROM routing WHERE operation IS NOT NULL GROUP BY ALL
), pair AS (
    SELECT *, coalesce(steps, []) AS planned FROM work_order LEFT JOIN route USING (material)
)
SELECT order_id, material, len(booked) AS booked_steps, len(planned) AS planned_steps,
       len([s FOR s IN planned IF NOT list_contains(booked, s)]) AS missing_steps,
       len([s FOR s IN booked IF NOT list_contains(planned, s)]) AS unplanned_steps,
       len([i FOR i IN range(1, len(booked)) IF booked[i + 1] < booked[i]]) AS backward_moves
FROM pair

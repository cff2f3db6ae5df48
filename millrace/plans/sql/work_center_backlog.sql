WITH booking AS (
    SELECT material, order_id, work_center, try_cast(operation AS BIGINT) AS operation
    FROM labor WHERE regexp_full_match(operation, '[0-9]{1,18}')
), lot AS (
    SELECT material, avg(operation_qty) AS size FROM @counted_bookings GROUP BY ALL
), term AS (
    SELECT material, operation,
           (setup + if(labor_run_unit = 'H', labor_run, labor_run / 60)) / coalesce(size, base_qty) AS hours,
           setup_unit IS DISTINCT FROM '#' AND coalesce((
               SELECT bool_or(burden_rate IS DISTINCT FROM 0) FROM @listed_rates AS rate
               WHERE rate.std_text_key IS NOT DISTINCT FROM routing.std_text_key
           ), true) AS counts
    FROM routing LEFT JOIN lot USING (material) WHERE operation IS NOT NULL
), step AS (
    SELECT material, operation, coalesce(avg(hours) FILTER (counts AND isfinite(hours)), 0) AS unit_hours
    FROM term GROUP BY ALL
), center AS (
    SELECT material, operation, work_center FROM booking WHERE work_center <> '#'
    GROUP BY material, operation, work_center
    QUALIFY row_number() OVER (PARTITION BY material, operation ORDER BY count(*) DESC, work_center) = 1
), progress AS (
    SELECT material, order_id, max(operation) AS reached FROM booking WHERE order_id <> '#' GROUP BY ALL
), due AS (
    SELECT coalesce(work_center, '#') AS work_center, date_trunc('week', due_date)::DATE AS due_week,
           count(*) AS open_steps, sum(quantity * unit_hours) AS backlog_hours
    FROM @open_lines LEFT JOIN progress USING (material, order_id)
    JOIN step USING (material) LEFT JOIN center USING (material, operation)
    WHERE coalesce(operation > reached, true) GROUP BY 1, 2
)
SELECT *, sum(backlog_hours) OVER (PARTITION BY work_center ORDER BY due_week NULLS LAST) AS cumulative_hours FROM due

WITH direct AS (
    SELECT * FROM labor
    WHERE material IS DISTINCT FROM '#' AND order_id IS DISTINCT FROM '#' AND std_text_key IS DISTINCT FROM '#'
), step AS (
    SELECT material, order_id, std_text_key, operation, min(end_ts) AS first_ts, max(end_ts) AS last_ts
    FROM direct
    WHERE end_ts > (SELECT max(end_ts) FROM direct) - INTERVAL 210 DAY
      AND material IS NOT NULL AND std_text_key IS NOT NULL
      AND regexp_full_match(order_id, '[0-9]{1,18}') AND regexp_full_match(operation, '[0-9]{1,18}')
    GROUP BY ALL
), timed AS (
    SELECT material, std_text_key, operation::BIGINT AS step_no,
           greatest(date_sub('day', first_ts, last_ts), 1) AS process,
           greatest(date_sub('day', lag(last_ts) OVER in_order, first_ts), 0) AS wait
    FROM step
    WINDOW in_order AS (
        PARTITION BY order_id::BIGINT ORDER BY operation::BIGINT, material, order_id, std_text_key, operation
    )
), mean AS (
    SELECT material, std_text_key, step_no AS operation, trunc(avg(process)) AS process, trunc(avg(wait)) AS wait
    FROM timed GROUP BY ALL
)
SELECT material, std_text_key || '(' || operation || ')' AS op_label, operation,
       unnest(['PROCESS DAYS', 'WAIT DAYS']) AS phase, unnest([process, wait])::BIGINT AS days
FROM mean JOIN (SELECT material, operation FROM routing) USING (material, operation)

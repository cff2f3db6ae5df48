WITH text_key AS (
    SELECT std_text_key AS key_text, count(*) AS copies FROM @listed_rates GROUP BY ALL
), center AS (
    SELECT work_center AS key_text, count(*) AS copies
    FROM (SELECT DISTINCT work_center, burden_rate FROM burden_rates) WHERE work_center IS NOT NULL GROUP BY ALL
), step AS (
    SELECT material AS key_text, operation AS step_no, count(*) AS copies
    FROM routing WHERE material IS NOT NULL AND operation IS NOT NULL GROUP BY ALL
)
SELECT 'text_key' AS lookup, key_text, NULL::BIGINT AS operation, copies,
       (SELECT count(*) FROM labor WHERE std_text_key IS NOT DISTINCT FROM key_text) AS bookings
FROM text_key WHERE copies > 1
UNION ALL
SELECT 'work_center', key_text, NULL, copies, (SELECT count(*) FROM labor WHERE work_center = key_text)
FROM center WHERE copies > 1
UNION ALL
SELECT 'routing_step', key_text, step_no, copies,
       (SELECT count(*) FROM labor
        WHERE material = key_text AND regexp_full_match(operation, '[0-9]{1,18}')
          AND try_cast(operation AS BIGINT) = step_no)
FROM step WHERE copies > 1

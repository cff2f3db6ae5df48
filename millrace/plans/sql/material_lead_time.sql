WITH step AS (
    SELECT material, operation, max(days) FILTER (phase = 'PROCESS DAYS') AS process,
           max(days) FILTER (phase = 'WAIT DAYS') AS wait
    FROM @process_wait_days GROUP BY ALL
)
SELECT material, count(*) AS operations, sum(process)::BIGINT AS process_days, sum(wait)::BIGINT AS wait_days,
       sum(process + wait)::BIGINT AS lead_days,
       first(operation ORDER BY process + wait DESC, operation) AS slowest_operation
FROM step GROUP BY ALL

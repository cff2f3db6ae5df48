-- A reversal closes the latest earlier booking at its own depth: first among equal times, then among the rest.
WITH booking AS (
    SELECT row_seq, order_id, operation, work_center, end_ts, abs(hours_worked) AS hours, sign(hours_worked) AS sign,
           (order_id, operation, work_center, abs(hours_worked)) AS kind
    FROM labor WHERE order_id IS NOT NULL AND operation IS NOT NULL AND work_center IS NOT NULL AND hours_worked <> 0
), timed AS (
    SELECT *, sum(sign) OVER (PARTITION BY kind, end_ts ORDER BY row_seq) + (sign < 0)::INT AS depth FROM booking
), by_time AS (
    SELECT reversal.row_seq, original.row_seq AS cancelled_row_seq
    FROM (FROM timed WHERE sign < 0) AS reversal
    ASOF JOIN (FROM timed WHERE sign > 0) AS original USING (kind, end_ts, depth, row_seq)
), rest AS (
    SELECT *, sum(sign) OVER (PARTITION BY kind ORDER BY row_seq) + (sign < 0)::INT AS depth FROM booking
    WHERE order_id <> '#' AND row_seq NOT IN (SELECT unnest([row_seq, cancelled_row_seq]) FROM by_time)
), by_arrival AS (
    SELECT reversal.row_seq, original.row_seq AS cancelled_row_seq
    FROM (FROM rest WHERE sign < 0) AS reversal
    ASOF JOIN (FROM rest WHERE sign > 0) AS original USING (kind, depth, row_seq)
)
SELECT row_seq, order_id, operation, work_center, hours, cancelled_row_seq
FROM booking LEFT JOIN (FROM by_time UNION ALL FROM by_arrival) USING (row_seq)
WHERE sign < 0

WITH step AS (
    SELECT order_id, lag(work_center) OVER by_time AS from_center, work_center AS to_center,
           (epoch_us(end_ts) - epoch_us(lag(end_ts) OVER by_time)) / 3600e6 AS gap
    FROM labor WHERE order_id <> '#' AND work_center <> '#' AND end_ts IS NOT NULL
    WINDOW by_time AS (PARTITION BY order_id ORDER BY end_ts, row_seq)
)
SELECT from_center, to_center, count(*) AS handoffs, count(DISTINCT order_id) AS orders,
       avg(gap) AS mean_gap_hours, median(gap) AS median_gap_hours
FROM step WHERE from_center <> to_center GROUP BY ALL

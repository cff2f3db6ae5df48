WITH booking AS (
    SELECT *, date_sub('day', end_ts, max(end_ts) OVER (ORDER BY row_seq)) AS delay FROM labor WHERE end_ts IS NOT NULL
)
SELECT date_trunc('month', end_ts)::DATE AS month_start, count(*) AS bookings,
       count(*) FILTER (delay >= 7) AS late_bookings, coalesce(sum(hours_worked) FILTER (delay >= 7), 0) AS late_hours,
       max(delay) AS max_delay_days
FROM booking GROUP BY ALL
